-- uses: checked_orders
SELECT archive_id, customer_first_name, customer_last_name, name_ok
FROM checked_orders WHERE archive_id IS NOT NULL
