-- uses: accepted_messages
SELECT order_id, list_transform(order_items, lambda item: item.id) AS item_list
FROM accepted_messages
