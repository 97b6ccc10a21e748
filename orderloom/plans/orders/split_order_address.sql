-- uses: checked_orders
SELECT archive_id, address_kind,
    order_building_number, order_street_name, order_city, order_state_code, order_zip_code
FROM checked_orders WHERE archive_id IS NOT NULL
