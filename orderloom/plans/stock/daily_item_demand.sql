-- uses: sold_units
SELECT item_id, sold_at::DATE AS day, count(*) AS units, count(DISTINCT message_id) AS messages
FROM sold_units GROUP BY ALL
