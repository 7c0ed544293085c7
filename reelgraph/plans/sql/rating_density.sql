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
, s AS (
    SELECT min(vote_average) AS lo, max(vote_average) AS hi, count(*) AS n, avg(vote_average) AS mean,
           quantile_cont(vote_average, 0.5) AS median,
           stddev_samp(vote_average) * pow(count(*), -0.2) AS h
    FROM catalog
), grid AS (SELECT CAST(i + 1 AS INTEGER) AS point, lo + i * (hi - lo) / 199 AS x, h, n, mean, median
            FROM range(0, 200) t(i), s)
SELECT g.point, g.x, sum(exp(-0.5 * ((g.x - c.vote_average) / g.h) ** 2) / (g.h * sqrt(2 * pi()))) / g.n AS density,
       g.mean, g.median
FROM grid g, catalog c GROUP BY g.point, g.x, g.h, g.n, g.mean, g.median ORDER BY g.point
