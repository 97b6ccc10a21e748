-- uses: stored_payments payment_history_compaction
WITH payments AS (
    SELECT DISTINCT message_id, order_id, order_address, customer_first_name, customer_last_name,
        customer_ip, cost_total, order_currency AS currency, publish_time AS written_at
    FROM stored_payments WHERE message_id IS NOT NULL AND table_name IS NOT NULL
    UNION ALL BY NAME
    SELECT * EXCLUDE (copies) FROM payment_history_compaction
    WHERE currency IN ('USD', 'EUR', 'GBP')
), marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM shoppers
        WHERE lower(nullif(string_split(customer_name, ' ')[1], '')) = lower(customer_first_name)
            AND lower(nullif(string_split(customer_name, ' ')[2], '')) = lower(customer_last_name)
            AND erase_requested_at >= written_at) AS erased
    FROM payments
)
SELECT * REPLACE (
    if(erased, NULL, order_address) AS order_address,
    if(erased, NULL, customer_first_name) AS customer_first_name,
    if(erased, NULL, customer_last_name) AS customer_last_name,
    if(erased, NULL, customer_ip) AS customer_ip)
FROM marked
