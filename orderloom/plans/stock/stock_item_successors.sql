-- Chains are walked backwards from their ends, so the items that are never reached are in loops.
-- uses: sold_units
WITH RECURSIVE ended AS (
    SELECT item_id, if(replaced_by IS NULL, 'resolved', 'dangling') AS status,
        if(replaced_by IS NULL, item_id, NULL) AS current_item_id,
        if(replaced_by IS NULL, 0, NULL) AS hops
    FROM products WHERE replaced_by IS NULL OR replaced_by NOT IN (SELECT item_id FROM products)
    UNION ALL
    SELECT p.item_id, status, current_item_id, hops + 1
    FROM products p JOIN ended ON p.replaced_by = ended.item_id
), demand AS (
    SELECT item_id, count(message_id) AS units
    FROM products LEFT JOIN sold_units USING (item_id) GROUP BY item_id
)
SELECT item_id, coalesce(status, 'loop') AS status, current_item_id, hops, units,
    CASE WHEN hops IS NOT NULL THEN sum(units) OVER (PARTITION BY current_item_id)::BIGINT END
        AS family_units
FROM demand LEFT JOIN ended USING (item_id)
