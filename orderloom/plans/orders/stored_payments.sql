-- Sound orders with the integers that a payment table stores, and their table if they have one.
-- uses: checked_orders
SELECT message_id, archive_id, publish_time, order_currency,
    CASE WHEN order_currency IN ('USD', 'EUR', 'GBP')
        THEN lower(order_currency) || '_order_payment_history' END AS table_name,
    try_cast(regexp_extract(order_id, '^\d+$') AS BIGINT) AS order_id,
    {
        order_building_number: try_cast(regexp_extract(order_building_number, '^\d+$') AS BIGINT),
        order_street_name: order_street_name,
        order_city: order_city,
        order_state_code: order_state_code,
        order_zip_code: try_cast(regexp_extract(order_zip_code, '^\d+$') AS BIGINT)
    } AS order_address,
    customer_first_name, customer_last_name, customer_ip, cost_total
FROM checked_orders
WHERE reject_reason IS NULL
