-- uses: accepted_messages
SELECT message_id, to_json({
    order_id: order_id, item_list: list_transform(order_items, lambda item: item.id)
})::VARCHAR AS value
FROM accepted_messages
