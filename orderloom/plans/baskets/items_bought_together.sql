-- uses: basket_items
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS n FROM basket_items)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS baskets,
    count(*) / a.n AS confidence_a, count(*) / b.n AS confidence_b,
    count(*) * (SELECT count(DISTINCT archive_id) FROM basket_items) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.archive_id = b.archive_id AND a.item < b.item
GROUP BY a.item, b.item, a.n, b.n HAVING count(*) >= 3
