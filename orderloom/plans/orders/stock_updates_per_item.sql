-- uses: accepted_messages
WITH entries AS (
    SELECT message_id,
        (generate_subscripts(order_items, 1) - 1)::INT AS item_position,
        try_cast(regexp_extract(order_id, '^\d+$') AS BIGINT) AS order_id,
        try_cast(regexp_extract(unnest(order_items).id, '^\d+$') AS BIGINT) AS item_id
    FROM accepted_messages
)
SELECT *, to_json({order_id: order_id, item_list: [item_id]})::VARCHAR AS message FROM entries
