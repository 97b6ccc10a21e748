-- uses: checked_orders
WITH lags AS (
    SELECT DISTINCT message_id, publish_time::DATE AS day,
        date_diff('second', claimed_time, date_trunc('second', publish_time)) AS seconds
    FROM checked_orders WHERE message_id IS NOT NULL AND readable
), ranked AS (
    SELECT *, 100 * count(seconds) OVER (PARTITION BY day ORDER BY seconds)
        // count(seconds) OVER (PARTITION BY day) AS reached
    FROM lags WHERE seconds IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM lags WHERE seconds IS NULL
)
SELECT day, count(*) AS messages, count(*) - count(seconds) AS unusable,
    count(*) FILTER (seconds < 0) AS ahead, count(*) FILTER (seconds > 3600) AS late,
    min(seconds) FILTER (reached >= 50) AS lag_p50, min(seconds) FILTER (reached >= 95) AS lag_p95,
    min(seconds) FILTER (reached >= 99) AS lag_p99, max(seconds) AS lag_max
FROM ranked GROUP BY day
