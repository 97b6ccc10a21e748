-- uses: message_objects
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY day) AS of_day
    FROM (SELECT DISTINCT message_id, publish_time::DATE AS day, body
        FROM message_objects WHERE body IS NOT NULL)
), fields AS (
    SELECT day, of_day,
        unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS kind
    FROM objects
)
SELECT day, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS messages, count(*) / any_value(of_day) AS share,
    field_name IN ('customer_name', 'customer_time', 'customer_ip', 'order_id', 'order_currency',
        'order_address', 'order_items', 'cost_shipping', 'cost_tax') AS expected
FROM fields GROUP BY ALL
