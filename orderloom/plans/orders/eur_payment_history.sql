-- uses: stored_payments
SELECT order_id, order_address, customer_first_name, customer_last_name, customer_ip, cost_total
FROM stored_payments WHERE message_id IS NOT NULL AND order_currency = 'EUR'
