-- The stock messages that have a numeric order id.
-- uses: stock_objects
SELECT message_id, publish_time,
    try_cast(regexp_extract(body ->> 'order_id', '^\d+$') AS BIGINT) AS order_id
FROM stock_objects WHERE order_id IS NOT NULL
