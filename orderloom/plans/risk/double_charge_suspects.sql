WITH carts AS (
    SELECT *, list_sort(list_transform(order_items, lambda item: item.id)) AS cart
    FROM order_archive WHERE customer_name IS NOT NULL AND order_currency IS NOT NULL
)
SELECT archive_id, lag(archive_id) OVER alike AS previous_archive_id, customer_name,
    (epoch_us(received_at) - epoch_us(lag(received_at) OVER alike)) / 1e6 AS gap_seconds,
    coalesce(order_id = lag(order_id) OVER alike, false) AS same_order_id
FROM carts WHERE len(cart) > 0 AND list_count(cart) = len(cart)
WINDOW alike AS (PARTITION BY customer_name, order_currency, cart ORDER BY received_at, archive_id)
QUALIFY gap_seconds <= 600
