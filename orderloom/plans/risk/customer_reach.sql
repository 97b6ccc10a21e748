-- Every customer with each customer that links lead to, and the fewest links needed.
WITH RECURSIVE uses AS (
    SELECT * FROM (
        SELECT DISTINCT customer_name, unnest(['ip', 'postal']) AS kind,
            unnest([customer_ip, order_address]) AS address
        FROM order_archive WHERE customer_name <> '')
    WHERE address <> '' QUALIFY count(*) OVER (PARTITION BY kind, address) <= 20
), links AS (
    SELECT DISTINCT a.customer_name AS one, b.customer_name AS other
    FROM uses a JOIN uses b USING (kind, address)
), reach(customer_name, reached, hops) USING KEY (customer_name, reached) AS (
    SELECT DISTINCT customer_name, customer_name, 0 FROM order_archive WHERE customer_name <> ''
    UNION ALL
    SELECT DISTINCT r.customer_name, other, r.hops + 1
    FROM reach r JOIN links ON one = r.reached
    ANTI JOIN recurring.reach seen ON seen.customer_name = r.customer_name AND seen.reached = other
)
SELECT * FROM reach
