-- uses: decoded_messages
SELECT * EXCLUDE (publish_time, shopper_id, value) FROM decoded_messages
