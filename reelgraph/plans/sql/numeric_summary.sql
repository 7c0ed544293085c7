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
SELECT 'budget' AS "column", count(budget) AS count, avg(budget) AS mean, stddev_samp(budget) AS std,
       CAST(min(budget) AS DOUBLE) AS min, quantile_cont(budget, 0.25) AS p25, quantile_cont(budget, 0.5) AS p50,
       quantile_cont(budget, 0.75) AS p75, CAST(max(budget) AS DOUBLE) AS max FROM catalog
UNION ALL
SELECT 'revenue' AS "column", count(revenue) AS count, avg(revenue) AS mean, stddev_samp(revenue) AS std,
       CAST(min(revenue) AS DOUBLE) AS min, quantile_cont(revenue, 0.25) AS p25, quantile_cont(revenue, 0.5) AS p50,
       quantile_cont(revenue, 0.75) AS p75, CAST(max(revenue) AS DOUBLE) AS max FROM catalog
UNION ALL
SELECT 'runtime' AS "column", count(runtime) AS count, avg(runtime) AS mean, stddev_samp(runtime) AS std,
       CAST(min(runtime) AS DOUBLE) AS min, quantile_cont(runtime, 0.25) AS p25, quantile_cont(runtime, 0.5) AS p50,
       quantile_cont(runtime, 0.75) AS p75, CAST(max(runtime) AS DOUBLE) AS max FROM catalog
UNION ALL
SELECT 'popularity' AS "column", count(popularity) AS count, avg(popularity) AS mean, stddev_samp(popularity) AS std,
       CAST(min(popularity) AS DOUBLE) AS min, quantile_cont(popularity, 0.25) AS p25, quantile_cont(popularity, 0.5) AS p50,
       quantile_cont(popularity, 0.75) AS p75, CAST(max(popularity) AS DOUBLE) AS max FROM catalog
UNION ALL
SELECT 'vote_average' AS "column", count(vote_average) AS count, avg(vote_average) AS mean, stddev_samp(vote_average) AS std,
       CAST(min(vote_average) AS DOUBLE) AS min, quantile_cont(vote_average, 0.25) AS p25, quantile_cont(vote_average, 0.5) AS p50,
       quantile_cont(vote_average, 0.75) AS p75, CAST(max(vote_average) AS DOUBLE) AS max FROM catalog
UNION ALL
SELECT 'vote_count' AS "column", count(vote_count) AS count, avg(vote_count) AS mean, stddev_samp(vote_count) AS std,
       CAST(min(vote_count) AS DOUBLE) AS min, quantile_cont(vote_count, 0.25) AS p25, quantile_cont(vote_count, 0.5) AS p50,
       quantile_cont(vote_count, 0.75) AS p75, CAST(max(vote_count) AS DOUBLE) AS max FROM catalog
