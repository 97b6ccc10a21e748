-- uses: checked_orders
SELECT archive_id, len(order_items)::INT AS item_count, cost_total
FROM checked_orders WHERE archive_id IS NOT NULL
