-- uses: sold_units stock_on_hand
WITH running AS (
    SELECT item_id, counted, message_id, sold_at AS sold_out_at,
        count(*) OVER (PARTITION BY item_id ORDER BY sold_at, message_id) AS sold
    FROM sold_units JOIN stock_on_hand USING (item_id)
    WHERE sold_at > counted_at
)
SELECT * FROM running WHERE sold >= counted
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY sold) = 1
