SELECT * EXCLUDE (written_at), min(written_at) AS written_at, count(*) AS copies
FROM payment_history GROUP BY ALL
