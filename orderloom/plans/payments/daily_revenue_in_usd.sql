WITH calendar AS (
    SELECT currency, unnest((
        SELECT generate_series(min(written_at)::DATE, max(written_at)::DATE, INTERVAL 1 DAY)
        FROM payment_history))::DATE AS day
    FROM (SELECT DISTINCT currency FROM payment_history)
), daily AS (
    SELECT c.currency, day, count(cost_total) AS payments,
        coalesce(sum(cost_total::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS revenue
    FROM calendar c
    LEFT JOIN payment_history p ON p.currency = c.currency AND written_at::DATE = day
    GROUP BY ALL
), rated AS (
    SELECT *, if(currency = 'USD', 1, (
        SELECT usd_per_unit FROM fx_rates r
        WHERE r.currency = daily.currency AND usd_per_unit > 0 AND rate_date <= day
        ORDER BY rate_date DESC, published_at DESC, usd_per_unit DESC LIMIT 1)) AS usd_per_unit
    FROM daily
)
SELECT *, revenue::DOUBLE * usd_per_unit AS revenue_usd,
    sum(revenue::DOUBLE * usd_per_unit) OVER (PARTITION BY currency ORDER BY day ROWS 6 PRECEDING)
        AS revenue_usd_7d
FROM rated
