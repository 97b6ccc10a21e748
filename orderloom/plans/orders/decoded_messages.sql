-- Deliveries with the nine order fields, which are null unless the payload is readable.
-- uses: message_objects
WITH judged AS (
    SELECT *, coalesce(
        body IS NOT NULL
        AND coalesce(json_type(body, '$.order_items'), 'NULL') IN ('NULL', 'ARRAY')
        AND list_has_all(['NULL', 'OBJECT'], json_type(body, '$.order_items[*]'))
        AND list_has_all(
            ['NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'],
            [json_type(body, '$.cost_shipping'), json_type(body, '$.cost_tax')]
                || json_type(body, '$.order_items[*].price')),
        false) AS readable
    FROM message_objects
)
SELECT message_id, publish_time, shopper_id, value, readable,
    o ->> 'customer_name' AS customer_name,
    o ->> 'customer_time' AS customer_time,
    o ->> 'customer_ip' AS customer_ip,
    o ->> 'order_id' AS order_id,
    o ->> 'order_currency' AS order_currency,
    o ->> 'order_address' AS order_address,
    from_json(o -> 'order_items', '[{"id": "VARCHAR", "name": "VARCHAR", "price": "DOUBLE"}]')
        AS order_items,
    (o ->> 'cost_shipping')::DOUBLE AS cost_shipping,
    (o ->> 'cost_tax')::DOUBLE AS cost_tax
FROM (SELECT *, CASE WHEN readable THEN body END AS o FROM judged)
