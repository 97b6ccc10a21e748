-- uses: stored_payments
WITH routed AS (
    SELECT * REPLACE (
        CASE order_currency WHEN 'USA' THEN 'usd_order_payment_history'
            WHEN 'CAD' THEN 'cad_order_payment_history'
            ELSE coalesce(table_name, 'unrouted') END AS table_name)
    FROM stored_payments WHERE message_id IS NOT NULL
)
SELECT table_name, order_id, cost_total,
    CASE WHEN table_name = 'unrouted' THEN order_currency END AS unrouted_currency
FROM routed
