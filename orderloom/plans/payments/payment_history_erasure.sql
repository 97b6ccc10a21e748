WITH marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM shoppers
        WHERE lower(nullif(string_split(customer_name, ' ')[1], '')) = lower(customer_first_name)
            AND lower(nullif(string_split(customer_name, ' ')[2], '')) = lower(customer_last_name)
            AND erase_requested_at >= written_at) AS erased
    FROM payment_history
)
SELECT * REPLACE (
    if(erased, NULL, order_address) AS order_address,
    if(erased, NULL, customer_first_name) AS customer_first_name,
    if(erased, NULL, customer_last_name) AS customer_last_name,
    if(erased, NULL, customer_ip) AS customer_ip)
FROM marked
