-- uses: sold_units
WITH sold AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY sold_at) AS n FROM sold_units
), supply AS (
    SELECT *, sum(quantity) OVER (PARTITION BY item_id ORDER BY moved_at, movement_id) AS through
    FROM stock_movements WHERE kind = 'delivery' AND quantity > 0
)
SELECT sold.item_id, date_trunc('month', sold_at)::DATE AS month, count(*) AS units,
    count(*) - count(through) AS unsupplied_units,
    count(through) - count(unit_cost) AS unpriced_units,
    coalesce(sum(unit_cost::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS cost_usd
FROM sold
LEFT JOIN supply ON sold.item_id = supply.item_id AND n > through - quantity AND n <= through
GROUP BY ALL
