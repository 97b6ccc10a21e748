-- DuckDB counts edits in bytes, so each pair's non-ASCII letters are first mapped to capitals.
WITH spellings AS (
    SELECT order_address, count(*) AS orders,
        row_number() OVER (ORDER BY count(*) DESC, order_address) AS place,
        regexp_replace(order_address, '\D', '', 'g') AS digits,
        regexp_replace(lower(order_address), '[^\p{L}0-9]', '', 'g') AS plain
    FROM order_archive WHERE regexp_matches(order_address, '\d') GROUP BY order_address
), compared AS (
    SELECT a.order_address, a.orders, b.order_address AS preferred_address, b.place,
        regexp_replace(a.plain || b.plain, '[[:ascii:]]', '', 'g') AS wide,
        levenshtein(translate(a.plain, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            translate(b.plain, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))::INT AS distance
    FROM spellings a JOIN spellings b ON a.digits = b.digits AND b.place < a.place
)
SELECT order_address, orders, preferred_address, distance FROM compared WHERE distance <= 4
QUALIFY row_number() OVER (PARTITION BY order_address ORDER BY place) = 1
