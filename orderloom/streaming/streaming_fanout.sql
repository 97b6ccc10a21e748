-- uses: stock_update_sink payment_history_load rejected_orders
SELECT 'stock_updates' AS sink, * FROM stock_update_sink
UNION ALL BY NAME
SELECT table_name AS sink, * EXCLUDE (table_name) REPLACE (order_id::VARCHAR AS order_id)
FROM payment_history_load
UNION ALL BY NAME
SELECT 'rejects' AS sink, reject_reason FROM rejected_orders
