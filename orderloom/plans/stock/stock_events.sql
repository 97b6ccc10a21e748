-- Sold units, deliveries and stocktakes in one shape. Only a stocktake has `counted`.
-- uses: sold_units
SELECT item_id, moved_at AS moment, movement_id, 0 AS sold,
    if(kind = 'delivery', quantity, 0)::BIGINT AS delivered,
    if(kind = 'count', quantity, NULL)::BIGINT AS counted
FROM stock_movements WHERE kind IN ('count', 'delivery') AND quantity IS NOT NULL
UNION ALL
SELECT item_id, sold_at, NULL, 1, 0, NULL FROM sold_units
