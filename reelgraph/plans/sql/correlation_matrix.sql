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
SELECT 'budget' AS col_a, 'budget' AS col_b,
       covar_samp(budget, budget) / nullif(stddev_samp(budget) * stddev_samp(budget), 0) AS corr
FROM catalog WHERE budget IS NOT NULL AND budget IS NOT NULL
UNION ALL
SELECT 'budget' AS col_a, 'revenue' AS col_b,
       covar_samp(budget, revenue) / nullif(stddev_samp(budget) * stddev_samp(revenue), 0) AS corr
FROM catalog WHERE budget IS NOT NULL AND revenue IS NOT NULL
UNION ALL
SELECT 'budget' AS col_a, 'runtime' AS col_b,
       covar_samp(budget, runtime) / nullif(stddev_samp(budget) * stddev_samp(runtime), 0) AS corr
FROM catalog WHERE budget IS NOT NULL AND runtime IS NOT NULL
UNION ALL
SELECT 'budget' AS col_a, 'popularity' AS col_b,
       covar_samp(budget, popularity) / nullif(stddev_samp(budget) * stddev_samp(popularity), 0) AS corr
FROM catalog WHERE budget IS NOT NULL AND popularity IS NOT NULL
UNION ALL
SELECT 'budget' AS col_a, 'vote_average' AS col_b,
       covar_samp(budget, vote_average) / nullif(stddev_samp(budget) * stddev_samp(vote_average), 0) AS corr
FROM catalog WHERE budget IS NOT NULL AND vote_average IS NOT NULL
UNION ALL
SELECT 'budget' AS col_a, 'vote_count' AS col_b,
       covar_samp(budget, vote_count) / nullif(stddev_samp(budget) * stddev_samp(vote_count), 0) AS corr
FROM catalog WHERE budget IS NOT NULL AND vote_count IS NOT NULL
UNION ALL
SELECT 'revenue' AS col_a, 'budget' AS col_b,
       covar_samp(revenue, budget) / nullif(stddev_samp(revenue) * stddev_samp(budget), 0) AS corr
FROM catalog WHERE revenue IS NOT NULL AND budget IS NOT NULL
UNION ALL
SELECT 'revenue' AS col_a, 'revenue' AS col_b,
       covar_samp(revenue, revenue) / nullif(stddev_samp(revenue) * stddev_samp(revenue), 0) AS corr
FROM catalog WHERE revenue IS NOT NULL AND revenue IS NOT NULL
UNION ALL
SELECT 'revenue' AS col_a, 'runtime' AS col_b,
       covar_samp(revenue, runtime) / nullif(stddev_samp(revenue) * stddev_samp(runtime), 0) AS corr
FROM catalog WHERE revenue IS NOT NULL AND runtime IS NOT NULL
UNION ALL
SELECT 'revenue' AS col_a, 'popularity' AS col_b,
       covar_samp(revenue, popularity) / nullif(stddev_samp(revenue) * stddev_samp(popularity), 0) AS corr
FROM catalog WHERE revenue IS NOT NULL AND popularity IS NOT NULL
UNION ALL
SELECT 'revenue' AS col_a, 'vote_average' AS col_b,
       covar_samp(revenue, vote_average) / nullif(stddev_samp(revenue) * stddev_samp(vote_average), 0) AS corr
FROM catalog WHERE revenue IS NOT NULL AND vote_average IS NOT NULL
UNION ALL
SELECT 'revenue' AS col_a, 'vote_count' AS col_b,
       covar_samp(revenue, vote_count) / nullif(stddev_samp(revenue) * stddev_samp(vote_count), 0) AS corr
FROM catalog WHERE revenue IS NOT NULL AND vote_count IS NOT NULL
UNION ALL
SELECT 'runtime' AS col_a, 'budget' AS col_b,
       covar_samp(runtime, budget) / nullif(stddev_samp(runtime) * stddev_samp(budget), 0) AS corr
FROM catalog WHERE runtime IS NOT NULL AND budget IS NOT NULL
UNION ALL
SELECT 'runtime' AS col_a, 'revenue' AS col_b,
       covar_samp(runtime, revenue) / nullif(stddev_samp(runtime) * stddev_samp(revenue), 0) AS corr
FROM catalog WHERE runtime IS NOT NULL AND revenue IS NOT NULL
UNION ALL
SELECT 'runtime' AS col_a, 'runtime' AS col_b,
       covar_samp(runtime, runtime) / nullif(stddev_samp(runtime) * stddev_samp(runtime), 0) AS corr
FROM catalog WHERE runtime IS NOT NULL AND runtime IS NOT NULL
UNION ALL
SELECT 'runtime' AS col_a, 'popularity' AS col_b,
       covar_samp(runtime, popularity) / nullif(stddev_samp(runtime) * stddev_samp(popularity), 0) AS corr
FROM catalog WHERE runtime IS NOT NULL AND popularity IS NOT NULL
UNION ALL
SELECT 'runtime' AS col_a, 'vote_average' AS col_b,
       covar_samp(runtime, vote_average) / nullif(stddev_samp(runtime) * stddev_samp(vote_average), 0) AS corr
FROM catalog WHERE runtime IS NOT NULL AND vote_average IS NOT NULL
UNION ALL
SELECT 'runtime' AS col_a, 'vote_count' AS col_b,
       covar_samp(runtime, vote_count) / nullif(stddev_samp(runtime) * stddev_samp(vote_count), 0) AS corr
FROM catalog WHERE runtime IS NOT NULL AND vote_count IS NOT NULL
UNION ALL
SELECT 'popularity' AS col_a, 'budget' AS col_b,
       covar_samp(popularity, budget) / nullif(stddev_samp(popularity) * stddev_samp(budget), 0) AS corr
FROM catalog WHERE popularity IS NOT NULL AND budget IS NOT NULL
UNION ALL
SELECT 'popularity' AS col_a, 'revenue' AS col_b,
       covar_samp(popularity, revenue) / nullif(stddev_samp(popularity) * stddev_samp(revenue), 0) AS corr
FROM catalog WHERE popularity IS NOT NULL AND revenue IS NOT NULL
UNION ALL
SELECT 'popularity' AS col_a, 'runtime' AS col_b,
       covar_samp(popularity, runtime) / nullif(stddev_samp(popularity) * stddev_samp(runtime), 0) AS corr
FROM catalog WHERE popularity IS NOT NULL AND runtime IS NOT NULL
UNION ALL
SELECT 'popularity' AS col_a, 'popularity' AS col_b,
       covar_samp(popularity, popularity) / nullif(stddev_samp(popularity) * stddev_samp(popularity), 0) AS corr
FROM catalog WHERE popularity IS NOT NULL AND popularity IS NOT NULL
UNION ALL
SELECT 'popularity' AS col_a, 'vote_average' AS col_b,
       covar_samp(popularity, vote_average) / nullif(stddev_samp(popularity) * stddev_samp(vote_average), 0) AS corr
FROM catalog WHERE popularity IS NOT NULL AND vote_average IS NOT NULL
UNION ALL
SELECT 'popularity' AS col_a, 'vote_count' AS col_b,
       covar_samp(popularity, vote_count) / nullif(stddev_samp(popularity) * stddev_samp(vote_count), 0) AS corr
FROM catalog WHERE popularity IS NOT NULL AND vote_count IS NOT NULL
UNION ALL
SELECT 'vote_average' AS col_a, 'budget' AS col_b,
       covar_samp(vote_average, budget) / nullif(stddev_samp(vote_average) * stddev_samp(budget), 0) AS corr
FROM catalog WHERE vote_average IS NOT NULL AND budget IS NOT NULL
UNION ALL
SELECT 'vote_average' AS col_a, 'revenue' AS col_b,
       covar_samp(vote_average, revenue) / nullif(stddev_samp(vote_average) * stddev_samp(revenue), 0) AS corr
FROM catalog WHERE vote_average IS NOT NULL AND revenue IS NOT NULL
UNION ALL
SELECT 'vote_average' AS col_a, 'runtime' AS col_b,
       covar_samp(vote_average, runtime) / nullif(stddev_samp(vote_average) * stddev_samp(runtime), 0) AS corr
FROM catalog WHERE vote_average IS NOT NULL AND runtime IS NOT NULL
UNION ALL
SELECT 'vote_average' AS col_a, 'popularity' AS col_b,
       covar_samp(vote_average, popularity) / nullif(stddev_samp(vote_average) * stddev_samp(popularity), 0) AS corr
FROM catalog WHERE vote_average IS NOT NULL AND popularity IS NOT NULL
UNION ALL
SELECT 'vote_average' AS col_a, 'vote_average' AS col_b,
       covar_samp(vote_average, vote_average) / nullif(stddev_samp(vote_average) * stddev_samp(vote_average), 0) AS corr
FROM catalog WHERE vote_average IS NOT NULL AND vote_average IS NOT NULL
UNION ALL
SELECT 'vote_average' AS col_a, 'vote_count' AS col_b,
       covar_samp(vote_average, vote_count) / nullif(stddev_samp(vote_average) * stddev_samp(vote_count), 0) AS corr
FROM catalog WHERE vote_average IS NOT NULL AND vote_count IS NOT NULL
UNION ALL
SELECT 'vote_count' AS col_a, 'budget' AS col_b,
       covar_samp(vote_count, budget) / nullif(stddev_samp(vote_count) * stddev_samp(budget), 0) AS corr
FROM catalog WHERE vote_count IS NOT NULL AND budget IS NOT NULL
UNION ALL
SELECT 'vote_count' AS col_a, 'revenue' AS col_b,
       covar_samp(vote_count, revenue) / nullif(stddev_samp(vote_count) * stddev_samp(revenue), 0) AS corr
FROM catalog WHERE vote_count IS NOT NULL AND revenue IS NOT NULL
UNION ALL
SELECT 'vote_count' AS col_a, 'runtime' AS col_b,
       covar_samp(vote_count, runtime) / nullif(stddev_samp(vote_count) * stddev_samp(runtime), 0) AS corr
FROM catalog WHERE vote_count IS NOT NULL AND runtime IS NOT NULL
UNION ALL
SELECT 'vote_count' AS col_a, 'popularity' AS col_b,
       covar_samp(vote_count, popularity) / nullif(stddev_samp(vote_count) * stddev_samp(popularity), 0) AS corr
FROM catalog WHERE vote_count IS NOT NULL AND popularity IS NOT NULL
UNION ALL
SELECT 'vote_count' AS col_a, 'vote_average' AS col_b,
       covar_samp(vote_count, vote_average) / nullif(stddev_samp(vote_count) * stddev_samp(vote_average), 0) AS corr
FROM catalog WHERE vote_count IS NOT NULL AND vote_average IS NOT NULL
UNION ALL
SELECT 'vote_count' AS col_a, 'vote_count' AS col_b,
       covar_samp(vote_count, vote_count) / nullif(stddev_samp(vote_count) * stddev_samp(vote_count), 0) AS corr
FROM catalog WHERE vote_count IS NOT NULL AND vote_count IS NOT NULL
