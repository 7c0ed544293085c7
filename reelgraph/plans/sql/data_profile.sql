SELECT 'id' AS "column", (SELECT count(*) FROM movies) AS n_rows,
       (SELECT count(*) FROM movies WHERE id IS NULL) AS n_nulls,
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)) AS n_duplicate_rows
UNION ALL
SELECT 'title' AS "column", (SELECT count(*) FROM movies) AS n_rows,
       (SELECT count(*) FROM movies WHERE title IS NULL) AS n_nulls,
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)) AS n_duplicate_rows
UNION ALL
SELECT 'overview' AS "column", (SELECT count(*) FROM movies) AS n_rows,
       (SELECT count(*) FROM movies WHERE overview IS NULL) AS n_nulls,
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)) AS n_duplicate_rows
UNION ALL
SELECT 'homepage' AS "column", (SELECT count(*) FROM movies) AS n_rows,
       (SELECT count(*) FROM movies WHERE homepage IS NULL) AS n_nulls,
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)) AS n_duplicate_rows
UNION ALL
SELECT 'tagline' AS "column", (SELECT count(*) FROM movies) AS n_rows,
       (SELECT count(*) FROM movies WHERE tagline IS NULL) AS n_nulls,
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)) AS n_duplicate_rows
UNION ALL
SELECT 'genres' AS "column", (SELECT count(*) FROM movies) AS n_rows,
       (SELECT count(*) FROM movies WHERE genres IS NULL) AS n_nulls,
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)) AS n_duplicate_rows
UNION ALL
SELECT 'keywords' AS "column", (SELECT count(*) FROM movies) AS n_rows,
       (SELECT count(*) FROM movies WHERE keywords IS NULL) AS n_nulls,
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)) AS n_duplicate_rows
UNION ALL
SELECT 'production_companies' AS "column", (SELECT count(*) FROM movies) AS n_rows,
       (SELECT count(*) FROM movies WHERE production_companies IS NULL) AS n_nulls,
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)) AS n_duplicate_rows
UNION ALL
SELECT 'production_countries' AS "column", (SELECT count(*) FROM movies) AS n_rows,
       (SELECT count(*) FROM movies WHERE production_countries IS NULL) AS n_nulls,
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)) AS n_duplicate_rows
UNION ALL
SELECT 'release_date' AS "column", (SELECT count(*) FROM movies) AS n_rows,
       (SELECT count(*) FROM movies WHERE release_date IS NULL) AS n_nulls,
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)) AS n_duplicate_rows
UNION ALL
SELECT 'original_language' AS "column", (SELECT count(*) FROM movies) AS n_rows,
       (SELECT count(*) FROM movies WHERE original_language IS NULL) AS n_nulls,
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)) AS n_duplicate_rows
UNION ALL
SELECT 'budget' AS "column", (SELECT count(*) FROM movies) AS n_rows,
       (SELECT count(*) FROM movies WHERE budget IS NULL) AS n_nulls,
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)) AS n_duplicate_rows
UNION ALL
SELECT 'revenue' AS "column", (SELECT count(*) FROM movies) AS n_rows,
       (SELECT count(*) FROM movies WHERE revenue IS NULL) AS n_nulls,
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)) AS n_duplicate_rows
UNION ALL
SELECT 'vote_count' AS "column", (SELECT count(*) FROM movies) AS n_rows,
       (SELECT count(*) FROM movies WHERE vote_count IS NULL) AS n_nulls,
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)) AS n_duplicate_rows
UNION ALL
SELECT 'runtime' AS "column", (SELECT count(*) FROM movies) AS n_rows,
       (SELECT count(*) FROM movies WHERE runtime IS NULL) AS n_nulls,
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)) AS n_duplicate_rows
UNION ALL
SELECT 'popularity' AS "column", (SELECT count(*) FROM movies) AS n_rows,
       (SELECT count(*) FROM movies WHERE popularity IS NULL) AS n_nulls,
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)) AS n_duplicate_rows
UNION ALL
SELECT 'vote_average' AS "column", (SELECT count(*) FROM movies) AS n_rows,
       (SELECT count(*) FROM movies WHERE vote_average IS NULL) AS n_nulls,
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)) AS n_duplicate_rows
