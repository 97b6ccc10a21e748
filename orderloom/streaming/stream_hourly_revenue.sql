-- uses: accepted_messages
WITH timed AS (
    SELECT DISTINCT message_id, publish_time, order_currency, cost_total,
        coalesce(abs(epoch_us(publish_time) - epoch_us(claimed_time)) <= 86400000000, false)
            AS believed,
        date_trunc('hour', if(believed, claimed_time, publish_time)) AS hour_start
    FROM accepted_messages WHERE order_currency IN ('USD', 'EUR', 'GBP')
)
SELECT order_currency, hour_start, count(*) AS orders,
    sum(cost_total::DECIMAL(18, 2))::DECIMAL(18, 2) AS revenue,
    count(*) FILTER (publish_time >= hour_start + INTERVAL 2 HOUR) AS late_orders,
    count(*) FILTER (NOT believed) AS retimed_orders
FROM timed GROUP BY ALL
