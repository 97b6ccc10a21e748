-- uses: payment_records
WITH dated AS (
    SELECT p.*, date_trunc('month', received_at)::DATE AS month
    FROM payment_records p JOIN order_archive USING (archive_id)
)
SELECT archive_id, order_currency, month, order_id, cost_total,
    count(*) OVER stratum / least(25, count(*) OVER stratum) AS weight
FROM dated
WINDOW stratum AS (PARTITION BY order_currency, month)
QUALIFY row_number() OVER (stratum ORDER BY sha256('audit:' || archive_id)) <= 25
