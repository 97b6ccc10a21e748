-- uses: checked_orders stored_payments
WITH records(sink, origin, moment, total) AS (
    SELECT lower(currency) || '_order_payment_history', 'existing', written_at, cost_total
    FROM payment_history WHERE currency IN ('USD', 'EUR', 'GBP')
    UNION ALL
    SELECT table_name, 'backfill', publish_time, cost_total
    FROM stored_payments WHERE message_id IS NOT NULL AND table_name IS NOT NULL
    UNION ALL
    SELECT if(reject_reason IS NULL, 'stock_updates', 'rejects'), 'backfill', publish_time, NULL
    FROM checked_orders WHERE message_id IS NOT NULL
)
SELECT sink, origin, moment::DATE AS day, count(*) AS records,
    sum(total::DECIMAL(18, 2))::DECIMAL(18, 2) AS cost_total
FROM records GROUP BY ALL
