-- uses: stock_orders sold_units
WITH updates AS (
    SELECT message_id, publish_time, order_id, list(item_id ORDER BY position) AS item_ids
    FROM stock_orders JOIN sold_units USING (message_id) GROUP BY ALL
)
SELECT message_id, publish_time, order_id, len(item_ids)::INT AS units,
    first_value(message_id) OVER alike AS first_message_id,
    first_value(publish_time) OVER alike AS first_publish_time
FROM updates
WINDOW alike AS (PARTITION BY order_id, item_ids ORDER BY publish_time, message_id)
QUALIFY row_number() OVER alike > 1
