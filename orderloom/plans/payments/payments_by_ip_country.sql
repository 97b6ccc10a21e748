WITH ips AS (
    SELECT customer_ip, try_cast(string_split(customer_ip, '.') AS BIGINT[]) AS octets,
        list_reduce(octets, lambda high, low: high * 256 + low) AS number
    FROM (SELECT DISTINCT customer_ip FROM payment_history
        WHERE regexp_full_match(customer_ip, '\d{1,3}(\.\d{1,3}){3}'))
    WHERE list_max(octets) <= 255
), located AS (
    SELECT * FROM ips LEFT JOIN ip_blocks ON number BETWEEN first_ip AND last_ip
    QUALIFY row_number() OVER (PARTITION BY customer_ip ORDER BY last_ip - first_ip, block_id) = 1
)
SELECT CASE WHEN number IS NULL THEN 'invalid' WHEN block_id IS NULL THEN 'unlisted'
        ELSE 'found' END AS lookup,
    country, network_kind, currency, count(*) AS payments,
    count(*) FILTER (local_currency <> currency) AS foreign_payments,
    coalesce(sum(cost_total::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS revenue
FROM payment_history LEFT JOIN located USING (customer_ip) GROUP BY ALL
