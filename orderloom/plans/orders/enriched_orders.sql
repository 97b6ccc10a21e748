-- uses: accepted_messages
SELECT message_id, customer_name, customer_time, customer_ip, order_id, order_currency,
    order_address, order_items, cost_shipping, cost_tax, customer_first_name, customer_last_name,
    order_building_number, order_street_name, order_city, order_state_code, order_zip_code,
    cost_total
FROM accepted_messages
