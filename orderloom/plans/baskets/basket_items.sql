-- The distinct items of each archived order.
SELECT DISTINCT archive_id, item
FROM (SELECT archive_id, unnest(order_items).id AS item FROM order_archive)
WHERE item IS NOT NULL
