-- uses: customer_reach
SELECT customer_name, min(hops) FILTER (disputed) AS hops,
    first(reached ORDER BY hops, reached) FILTER (disputed) AS nearest_source
FROM (
    SELECT *, reached IN (SELECT customer_name FROM order_archive WHERE charged_back) AS disputed
    FROM customer_reach)
GROUP BY customer_name
