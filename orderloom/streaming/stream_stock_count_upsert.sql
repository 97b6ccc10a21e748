-- uses: stock_events
SELECT item_id, sum(sold)::BIGINT AS sold, sum(delivered)::BIGINT AS delivered,
    sum(delivered - sold)::BIGINT AS net_change, max(moment) AS last_change_at
FROM stock_events WHERE counted IS NULL GROUP BY item_id
