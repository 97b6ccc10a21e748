SELECT message_id, publish_time, shopper_id, value FROM order_messages
