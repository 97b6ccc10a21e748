SELECT archive_id, customer_ip,
    count(*) OVER (ip RANGE to_microseconds(3599999999) PRECEDING) AS orders_1h,
    count(DISTINCT customer_name) OVER (ip RANGE to_microseconds(86399999999) PRECEDING)
        AS names_24h,
    orders_1h >= 5 AS burst
FROM order_archive WHERE customer_ip <> ''
WINDOW ip AS (PARTITION BY customer_ip ORDER BY received_at)
