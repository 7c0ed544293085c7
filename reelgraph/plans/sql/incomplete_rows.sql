SELECT id, list_filter([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN title IS NULL THEN 'title' END, CASE WHEN overview IS NULL THEN 'overview' END, CASE WHEN homepage IS NULL THEN 'homepage' END, CASE WHEN tagline IS NULL THEN 'tagline' END, CASE WHEN genres IS NULL THEN 'genres' END, CASE WHEN keywords IS NULL THEN 'keywords' END, CASE WHEN production_companies IS NULL THEN 'production_companies' END, CASE WHEN production_countries IS NULL THEN 'production_countries' END, CASE WHEN release_date IS NULL THEN 'release_date' END, CASE WHEN original_language IS NULL THEN 'original_language' END, CASE WHEN budget IS NULL THEN 'budget' END, CASE WHEN revenue IS NULL THEN 'revenue' END, CASE WHEN vote_count IS NULL THEN 'vote_count' END, CASE WHEN runtime IS NULL THEN 'runtime' END, CASE WHEN popularity IS NULL THEN 'popularity' END, CASE WHEN vote_average IS NULL THEN 'vote_average' END], lambda x: x IS NOT NULL) AS null_columns
FROM movies WHERE len(list_filter([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN title IS NULL THEN 'title' END, CASE WHEN overview IS NULL THEN 'overview' END, CASE WHEN homepage IS NULL THEN 'homepage' END, CASE WHEN tagline IS NULL THEN 'tagline' END, CASE WHEN genres IS NULL THEN 'genres' END, CASE WHEN keywords IS NULL THEN 'keywords' END, CASE WHEN production_companies IS NULL THEN 'production_companies' END, CASE WHEN production_countries IS NULL THEN 'production_countries' END, CASE WHEN release_date IS NULL THEN 'release_date' END, CASE WHEN original_language IS NULL THEN 'original_language' END, CASE WHEN budget IS NULL THEN 'budget' END, CASE WHEN revenue IS NULL THEN 'revenue' END, CASE WHEN vote_count IS NULL THEN 'vote_count' END, CASE WHEN runtime IS NULL THEN 'runtime' END, CASE WHEN popularity IS NULL THEN 'popularity' END, CASE WHEN vote_average IS NULL THEN 'vote_average' END], lambda x: x IS NOT NULL)) > 0 ORDER BY id
