-- uses: assemble_orders
WITH judged AS (
    SELECT *,
        round(list_reduce(
            [cost_shipping + cost_tax] || list_transform(order_items, lambda item: item.price),
            lambda due, price: due + price), 2) AS total,
        CASE WHEN NOT coalesce(customer_name LIKE '% %', false) THEN 'bad_name'
            WHEN NOT coalesce(order_address = '' OR order_address LIKE '%,%,%'
                OR order_address LIKE '%, % % %', false) THEN 'bad_address'
            WHEN total IS NULL THEN 'bad_cost' END AS reject_reason
    FROM assemble_orders
), records AS (
    SELECT 'rejects' AS sink, reject_reason FROM judged WHERE reject_reason IS NOT NULL
    UNION ALL BY NAME
    SELECT 'stock_updates' AS sink, order_id, len(order_items) AS items
    FROM judged WHERE reject_reason IS NULL
    UNION ALL BY NAME
    SELECT lower(order_currency) || '_order_payment_history' AS sink, total,
        try_cast(regexp_extract(order_id, '^\d+$') AS BIGINT)::VARCHAR AS order_id
    FROM judged WHERE reject_reason IS NULL AND order_currency IN ('USD', 'EUR', 'GBP')
)
SELECT sink, reject_reason, count(*) AS records, count(DISTINCT order_id) AS order_ids,
    sum(items)::BIGINT AS items, sum(total::DECIMAL(18, 2))::DECIMAL(18, 2) AS cost_total
FROM records GROUP BY ALL
