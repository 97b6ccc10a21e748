-- uses: accepted_messages
WITH once AS (
    SELECT DISTINCT message_id, shopper_id, publish_time, customer_name, order_address, customer_ip
    FROM accepted_messages WHERE shopper_id IS NOT NULL
)
SELECT shopper_id, count(*) OVER shopper AS orders,
    min(publish_time) OVER shopper AS first_order_at, publish_time AS last_order_at,
    once.customer_name, order_address, customer_ip,
    order_address = replace(postal_address, chr(10), ', ') AS address_on_file
FROM once LEFT JOIN shoppers USING (shopper_id)
WINDOW shopper AS (PARTITION BY shopper_id)
QUALIFY row_number() OVER (shopper ORDER BY publish_time DESC, message_id DESC) = 1
