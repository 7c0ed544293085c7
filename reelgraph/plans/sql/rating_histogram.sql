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
, b AS (SELECT min(vote_average) AS lo, max(vote_average) AS hi FROM catalog),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 21) t(i)),
binned AS (
    SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((vote_average - lo) / ((hi - lo) / 20)) AS INTEGER) + 1, 20) END AS bin
    FROM catalog, b
)
SELECT bins.bin, lo + (bins.bin - 1) * ((hi - lo) / 20) AS bin_low,
       CASE WHEN hi = lo THEN hi ELSE lo + bins.bin * ((hi - lo) / 20) END AS bin_high,
       (SELECT count(*) FROM binned WHERE binned.bin = bins.bin) AS n_movies
FROM bins, b WHERE hi <> lo OR bins.bin = 1 ORDER BY bins.bin
