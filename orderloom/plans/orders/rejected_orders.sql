-- uses: checked_orders
SELECT message_id, publish_time, value, reject_reason
FROM checked_orders WHERE message_id IS NOT NULL AND reject_reason IS NOT NULL
