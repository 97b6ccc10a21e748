-- uses: assemble_carts
SELECT checkout_id, customer_name, strftime(placed_at, '%d/%b/%Y:%H:%M:%S') AS customer_time,
    customer_ip, order_id, order_currency, replace(postal_address, chr(10), ', ') AS order_address,
    coalesce(order_items, []) AS order_items, cost_shipping, cost_tax
FROM checkouts JOIN shoppers USING (shopper_id) LEFT JOIN assemble_carts USING (checkout_id)
