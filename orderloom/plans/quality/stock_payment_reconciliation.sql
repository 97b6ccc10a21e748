-- uses: stock_orders
WITH s AS (
    SELECT order_id, count(*) AS n, min(publish_time) AS seen FROM stock_orders GROUP BY ALL
), p AS (
    SELECT order_id, count(*) AS n, min(written_at) AS seen
    FROM payment_history WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT order_id, coalesce(s.n, 0) AS stock_updates, coalesce(p.n, 0) AS payments,
    CASE WHEN p.n IS NULL THEN 'no_payment' WHEN s.n IS NULL THEN 'no_stock_update'
        WHEN s.n = p.n THEN 'matched' ELSE 'count_differs' END AS status,
    least(s.seen, p.seen) AS first_seen
FROM s FULL JOIN p USING (order_id)
