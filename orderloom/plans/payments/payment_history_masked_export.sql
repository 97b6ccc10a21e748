WITH masked AS (
    SELECT currency, written_at::DATE AS day,
        sha256('export|' || customer_first_name || '|' || customer_last_name) AS customer_token,
        CASE WHEN regexp_full_match(customer_ip, '\d{1,3}(\.\d{1,3}){3}')
            AND list_max(try_cast(string_split(customer_ip, '.') AS INT[])) <= 255
            THEN regexp_replace(customer_ip, '\d+$', '0') END AS ip_prefix,
        CASE WHEN order_address.order_zip_code BETWEEN 0 AND 99999
            THEN printf('%03d', order_address.order_zip_code // 100) END AS zip_prefix,
        cost_total
    FROM payment_history
)
SELECT * REPLACE (
    CASE WHEN count(DISTINCT customer_token) OVER (PARTITION BY zip_prefix) >= 5
        THEN zip_prefix END AS zip_prefix)
FROM masked
