-- uses: basket_items
WITH entries AS (
    SELECT *, (SELECT count(DISTINCT archive_id) FROM basket_items) AS total FROM basket_items
), twos AS (
    SELECT archive_id, a.total, [a.item, b.item] AS item_ids
    FROM entries a JOIN basket_items b USING (archive_id) WHERE a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY a.item, b.item) >= greatest(5, a.total / 1000)
), threes AS (
    SELECT archive_id, total, list_append(twos.item_ids, item) AS item_ids
    FROM twos JOIN basket_items USING (archive_id) WHERE twos.item_ids[-1] < item
    QUALIFY count(*) OVER (PARTITION BY twos.item_ids, item) >= greatest(5, total / 1000)
), fours AS (
    SELECT archive_id, total, list_append(threes.item_ids, item) AS item_ids
    FROM threes JOIN basket_items USING (archive_id) WHERE threes.item_ids[-1] < item
    QUALIFY count(*) OVER (PARTITION BY threes.item_ids, item) >= greatest(5, total / 1000)
), bundles AS (
    SELECT item_ids, count(*) AS baskets, count(*) / any_value(total) AS support
    FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY item_ids
)
SELECT *, NOT EXISTS (
    SELECT 1 FROM bundles larger
    WHERE len(larger.item_ids) > len(b.item_ids) AND list_has_all(larger.item_ids, b.item_ids)
) AS maximal
FROM bundles b
