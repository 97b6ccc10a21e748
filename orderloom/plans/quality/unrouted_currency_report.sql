-- uses: accepted_messages
WITH once AS (
    SELECT DISTINCT message_id, publish_time, order_currency, cost_total, len(order_items) AS units,
        translate(trim(order_currency, ' '), 'abdegprsu', 'ABDEGPRSU') AS tidied
    FROM accepted_messages WHERE coalesce(order_currency, '') NOT IN ('USD', 'EUR', 'GBP')
)
SELECT order_currency,
    CASE WHEN tidied IN ('USD', 'EUR', 'GBP') THEN tidied WHEN tidied = 'USA' THEN 'USD' END
        AS likely_currency,
    count(*) AS orders, sum(units)::BIGINT AS units,
    sum(cost_total::DECIMAL(18, 2))::DECIMAL(18, 2) AS cost_total,
    min(publish_time) AS first_seen, max(publish_time) AS last_seen
FROM once GROUP BY ALL
