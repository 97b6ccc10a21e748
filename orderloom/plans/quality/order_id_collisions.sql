SELECT order_id, count(*) AS copies,
    count(DISTINCT (customer_name, customer_time, customer_ip, order_currency, order_address,
        order_items, cost_shipping, cost_tax)) AS versions,
    count(DISTINCT customer_name) AS customers, if(versions = 1, 'repeat', 'collision') AS verdict,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM order_archive WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
