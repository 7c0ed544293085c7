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
, labels(bucket, lo, hi) AS (VALUES ('(0,60]', 0, 60), ('(60,90]', 60, 90), ('(90,120]', 90, 120),
    ('(120,150]', 120, 150), ('(150,180]', 150, 180), ('(180,300]', 180, 300))
SELECT l.bucket, count(c.movie_id) AS n_movies
FROM labels l LEFT JOIN catalog c ON c.runtime > l.lo AND c.runtime <= l.hi
GROUP BY l.bucket, l.lo ORDER BY l.lo
