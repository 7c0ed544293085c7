WITH catalog AS (
    SELECT m.id AS movie_id, m.title, m.original_language, m.release_date,
           CAST(year(try_strptime(m.release_date, '%Y-%m-%d')) AS INTEGER) AS year,
           m.runtime, m.popularity, m.vote_average, m.vote_count, m.budget, m.revenue
    FROM movies m JOIN credits c ON m.id = c.movie_id
    WHERE m.id IS NOT NULL AND m.title IS NOT NULL AND m.genres IS NOT NULL AND m.keywords IS NOT NULL
      AND m.production_companies IS NOT NULL AND m.production_countries IS NOT NULL
      AND m.release_date IS NOT NULL AND m.original_language IS NOT NULL AND m.budget IS NOT NULL
      AND m.revenue IS NOT NULL AND m.vote_count IS NOT NULL AND m.runtime IS NOT NULL
      AND m.popularity IS NOT NULL AND m.vote_average IS NOT NULL
      AND c.title IS NOT NULL AND c."cast" IS NOT NULL AND c.crew IS NOT NULL
)
, strict AS (
    SELECT movie_id, row_number() OVER (ORDER BY vote_average DESC, popularity DESC, movie_id) AS rank
    FROM catalog WHERE vote_average >= 7.5 AND vote_count >= 500 AND popularity >= 50
), loose AS (
    SELECT movie_id, row_number() OVER (ORDER BY vote_average DESC, movie_id) AS rank
    FROM catalog WHERE vote_average >= 7.5 AND vote_count >= 200
)
SELECT CAST(rank AS INTEGER) AS rank, movie_id, 'strict' AS tier FROM strict WHERE rank <= 5
UNION ALL
SELECT CAST(rank AS INTEGER) AS rank, movie_id, 'loose' AS tier FROM loose
WHERE rank <= 5 AND NOT EXISTS (SELECT 1 FROM strict)
ORDER BY rank
