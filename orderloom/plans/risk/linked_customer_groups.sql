-- uses: customer_reach
SELECT customer_name, min(reached) AS group_name, count(*) AS group_size
FROM customer_reach GROUP BY customer_name
