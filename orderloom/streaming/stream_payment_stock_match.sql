-- uses: stock_orders
SELECT CASE WHEN written_at IS NULL THEN 'no_payment'
        WHEN message_id IS NULL THEN 'no_stock_update' ELSE 'matched' END AS status,
    coalesce(s.order_id, p.order_id) AS order_id,
    message_id, publish_time, currency, cost_total, written_at
FROM stock_orders s FULL JOIN payment_history p ON s.order_id = p.order_id
    AND written_at BETWEEN publish_time - INTERVAL 15 MINUTE AND publish_time + INTERVAL 15 MINUTE
