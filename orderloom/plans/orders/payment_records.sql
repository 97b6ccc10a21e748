-- uses: checked_orders
SELECT archive_id, order_currency, order_id,
    struct_pack(order_building_number, order_street_name, order_city, order_state_code,
        order_zip_code) AS order_address,
    customer_first_name, customer_last_name, customer_ip, cost_total
FROM checked_orders
WHERE archive_id IS NOT NULL AND reject_reason IS NULL AND order_currency IN ('USD', 'EUR', 'GBP')
