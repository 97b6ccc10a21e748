SELECT checkout_id,
    list({id: item_id, name: item_name, price: price}
        ORDER BY line_no NULLS LAST, item_id NULLS LAST, price NULLS LAST) AS order_items,
    count(*)::INT AS item_count
FROM cart_lines LEFT JOIN products USING (item_id)
GROUP BY checkout_id
