-- uses: stored_payments
SELECT * EXCLUDE (message_id, publish_time, table_name)
FROM stored_payments WHERE archive_id IS NOT NULL AND table_name IS NOT NULL
