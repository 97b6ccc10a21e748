WITH spending AS (
    SELECT currency, order_address.order_state_code, customer_first_name, customer_last_name,
        count(*) AS payments, sum(cost_total::DECIMAL(18, 2))::DECIMAL(18, 2) AS spend
    FROM payment_history WHERE cost_total IS NOT NULL GROUP BY ALL
)
SELECT currency, order_state_code,
    row_number() OVER (PARTITION BY currency, order_state_code
        ORDER BY spend DESC, customer_last_name, customer_first_name)::INT AS place,
    customer_first_name, customer_last_name, payments, spend
FROM spending WHERE COLUMNS(*) IS NOT NULL QUALIFY place <= 5
