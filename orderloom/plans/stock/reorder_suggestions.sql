-- uses: sold_units stock_on_hand
WITH paced AS (
    SELECT item_id, on_hand, (
        SELECT count(*) FROM sold_units
        WHERE item_id = stock_on_hand.item_id
            AND sold_at::DATE > (SELECT max(sold_at)::DATE - 28 FROM sold_units)) AS recent_units
    FROM stock_on_hand
)
SELECT *, greatest(on_hand, 0) * 28 / nullif(recent_units, 0) AS days_left,
    (recent_units + 1) // 2 - on_hand AS reorder_units
FROM paced WHERE reorder_units > 0
