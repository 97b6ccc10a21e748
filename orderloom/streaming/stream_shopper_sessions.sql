-- uses: accepted_messages
WITH once AS (
    SELECT DISTINCT message_id, shopper_id, publish_time, order_address, len(order_items) AS units
    FROM accepted_messages WHERE shopper_id IS NOT NULL
), flagged AS (
    SELECT *, publish_time > lag(publish_time) OVER (
        PARTITION BY shopper_id ORDER BY publish_time) + INTERVAL 30 MINUTE AS opens
    FROM once
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY shopper_id ORDER BY publish_time) AS number
    FROM flagged
)
SELECT shopper_id, min(publish_time) AS session_start, max(publish_time) AS session_end,
    count(*) AS orders, sum(units)::BIGINT AS units, count(DISTINCT order_address) AS addresses
FROM numbered GROUP BY shopper_id, number
