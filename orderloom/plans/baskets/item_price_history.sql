WITH tallies AS (
    SELECT item.id AS item_id, order_currency, received_at::DATE AS day,
        item.price::DECIMAL(18, 2) AS price, count(*) AS n
    FROM (SELECT *, unnest(order_items) AS item FROM order_archive)
    WHERE order_currency IN ('USD', 'EUR', 'GBP') AND item.id IS NOT NULL AND item.price > 0
    GROUP BY ALL
), days AS (
    SELECT item_id, order_currency, day, first(price ORDER BY n DESC, price) AS price, sum(n) AS n
    FROM tallies GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY item_id, order_currency ORDER BY day)
        - row_number() OVER (PARTITION BY item_id, order_currency, price ORDER BY day) AS island
    FROM days
)
SELECT item_id, order_currency, min(day) AS first_day, max(day) AS last_day, price,
    sum(n)::BIGINT AS units,
    lag(price) OVER (PARTITION BY item_id, order_currency ORDER BY min(day)) AS previous_price
FROM islands GROUP BY item_id, order_currency, price, island
