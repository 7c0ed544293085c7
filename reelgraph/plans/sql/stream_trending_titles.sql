WITH users AS (
    SELECT DISTINCT CAST(ts AS DATE) AS day, title, regexp_replace(user_name, '[^\p{L}\p{N}_]', '_', 'g') AS user_key
    FROM user_actions
    WHERE lower(trim(action)) IN ('add_watchlist', 'mark_watched', 'like') AND title IS NOT NULL
), counts AS (
    SELECT day, title, count(*) AS n_users FROM users GROUP BY day, title
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n_users DESC, title) AS INTEGER) AS rank, title, n_users
FROM counts
QUALIFY rank <= 10
