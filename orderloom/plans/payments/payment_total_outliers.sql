WITH priced AS (
    SELECT currency, order_id, written_at, cost_total::DECIMAL(18, 2) AS cost_total
    FROM payment_history WHERE cost_total IS NOT NULL
), centred AS (
    SELECT *, quantile_disc(cost_total, 0.5) OVER (PARTITION BY currency) AS median_total
    FROM priced
), spread AS (
    SELECT *, quantile_disc(abs(cost_total - median_total), 0.5)
        OVER (PARTITION BY currency)::DECIMAL(18, 2) AS median_deviation
    FROM centred
)
SELECT *, if(cost_total <= 0, 'not_positive', 'too_high') AS reason
FROM spread WHERE cost_total <= 0 OR cost_total - median_total > 10 * median_deviation
