-- uses: checked_orders
SELECT publish_time::DATE AS day, count(*) AS deliveries,
    count(*) - count(DISTINCT message_id) AS redeliveries,
    count(*) FILTER (reject_reason = 'bad_json') AS bad_json,
    count(*) FILTER (reject_reason = 'bad_name') AS bad_name,
    count(*) FILTER (reject_reason = 'bad_address') AS bad_address,
    count(*) FILTER (reject_reason = 'bad_cost') AS bad_cost,
    count(*) FILTER (reject_reason IS NULL AND order_currency = 'USD') AS usd,
    count(*) FILTER (reject_reason IS NULL AND order_currency = 'EUR') AS eur,
    count(*) FILTER (reject_reason IS NULL AND order_currency = 'GBP') AS gbp,
    count(*) FILTER (reject_reason IS NULL) - usd - eur - gbp AS unrouted,
    count(*) FILTER (reject_reason IS NULL) AS stock_updates
FROM checked_orders WHERE message_id IS NOT NULL GROUP BY day
