-- uses: stock_events
WITH counts AS (
    SELECT item_id, moment AS counted_at, arg_max(counted, movement_id) AS found
    FROM stock_events WHERE counted IS NOT NULL GROUP BY ALL
), paired AS (
    SELECT *, lag(counted_at) OVER item AS since, lag(found) OVER item AS found_before
    FROM counts WINDOW item AS (PARTITION BY item_id ORDER BY counted_at)
)
SELECT item_id, counted_at, (found_before + sum(delivered - sold))::BIGINT AS expected,
    found AS counted, expected - found AS shrinkage
FROM paired JOIN stock_events USING (item_id)
WHERE moment > since AND moment <= counted_at
GROUP BY item_id, counted_at, found, found_before
