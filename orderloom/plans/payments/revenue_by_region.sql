SELECT CASE grouping(order_state_code, order_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state'
        ELSE 'currency' END AS level,
    currency, order_state_code, order_city, count(*) AS payments,
    count(DISTINCT (customer_first_name, customer_last_name))
        FILTER (customer_first_name IS NOT NULL AND customer_last_name IS NOT NULL) AS customers,
    sum(cost_total::DECIMAL(18, 2))::DECIMAL(18, 2) AS revenue
FROM (SELECT *, order_address.* FROM payment_history WHERE cost_total IS NOT NULL)
GROUP BY currency, ROLLUP (order_state_code, order_city)
