-- DuckDB counts edits in bytes, so each pair's non-ASCII letters are first mapped to capitals.
WITH places AS (
    SELECT order_zip_code, order_city, order_state_code, count(*) AS payments,
        CASE WHEN order_zip_code BETWEEN 0 AND 99999 THEN printf('%05d', order_zip_code) END
            AS zip_code
    FROM (SELECT order_address.* FROM payment_history) GROUP BY ALL
), compared AS (
    SELECT *,
        regexp_replace(lower(order_city || city), '[[:ascii:]]', '', 'g') AS wide,
        levenshtein(translate(lower(order_city), wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            translate(lower(city), wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS typos
    FROM places
    LEFT JOIN (FROM postal_codes WHERE city IS NOT NULL AND state_code IS NOT NULL) USING (zip_code)
)
SELECT order_zip_code, order_city, order_state_code, payments, zip_code,
    CASE WHEN zip_code IS NULL THEN 'no_zip' WHEN city IS NULL THEN 'unknown_zip'
        WHEN order_city IS NULL OR typos > 2 THEN 'mismatch'
        WHEN city = order_city AND state_code = order_state_code THEN 'confirmed'
        ELSE 'corrected' END AS verdict,
    if(typos <= 2, city, NULL) AS directory_city,
    if(typos <= 2, state_code, NULL) AS directory_state
FROM compared
QUALIFY row_number() OVER (
    PARTITION BY order_zip_code, order_city, order_state_code ORDER BY typos, city, state_code) = 1
