-- uses: stock_events
WITH last_counts AS (
    SELECT item_id, moment AS counted_at, counted FROM stock_events WHERE counted IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY moment DESC, movement_id DESC) = 1
), totals AS (
    SELECT item_id, counted_at, c.counted,
        sum(if(moment <= counted_at, 0, delivered))::BIGINT AS delivered,
        sum(if(moment <= counted_at, 0, sold))::BIGINT AS sold
    FROM stock_events LEFT JOIN last_counts c USING (item_id) GROUP BY ALL
)
SELECT *, coalesce(counted, 0) + delivered - sold AS on_hand FROM totals
