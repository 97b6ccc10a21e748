-- uses: checked_orders
WITH tallies AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, publish_time) - to_minutes(back) AS window_start,
        reject_reason, count(*) AS n
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM checked_orders)
    WHERE message_id IS NOT NULL GROUP BY ALL
)
SELECT window_start, sum(n)::BIGINT AS deliveries,
    sum(if(reject_reason IS NULL, 0, n))::BIGINT AS rejects,
    rejects / deliveries AS reject_rate,
    first(reject_reason ORDER BY reject_reason IS NULL, n DESC, reject_reason) AS top_reason,
    deliveries >= 10 AND rejects * 5 > deliveries AS alert
FROM tallies GROUP BY window_start
