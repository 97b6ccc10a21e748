-- The enriched deliveries that pass every check.
-- uses: checked_orders
SELECT * FROM checked_orders WHERE message_id IS NOT NULL AND reject_reason IS NULL
