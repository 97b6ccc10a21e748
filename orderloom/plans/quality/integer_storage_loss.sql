-- uses: payment_records
WITH texts AS (
    SELECT order_currency,
        unnest(['order_id', 'order_building_number', 'order_zip_code']) AS field_name,
        unnest([order_id, order_address.order_building_number, order_address.order_zip_code])
            AS text
    FROM payment_records
)
SELECT order_currency, field_name,
    CASE WHEN coalesce(text, '') = '' THEN 'absent'
        WHEN regexp_matches(text, '\D') THEN 'not_digits'
        WHEN try_cast(text AS BIGINT) IS NULL THEN 'overflow'
        WHEN text LIKE '0_%' THEN 'zeros_lost' ELSE 'kept' END AS outcome,
    count(*) AS payments, count(DISTINCT text) AS distinct_values, min(text) AS example
FROM texts GROUP BY ALL
