WITH flagged AS (
    SELECT *, order_address IS DISTINCT FROM lag(order_address) OVER (
        PARTITION BY customer_name ORDER BY received_at, archive_id) AS moved
    FROM order_archive WHERE customer_name <> '' AND order_address <> ''
), numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (
        PARTITION BY customer_name ORDER BY received_at, archive_id) AS version
    FROM flagged
)
SELECT customer_name, version, order_address, min(received_at) AS valid_from,
    lead(min(received_at)) OVER (PARTITION BY customer_name ORDER BY version) AS valid_to,
    count(*) AS orders
FROM numbered GROUP BY customer_name, version, order_address
