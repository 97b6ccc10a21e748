-- uses: streaming_fanout
SELECT sink, count(*) AS records, count(DISTINCT order_id) AS order_ids,
    sum(len(item_list))::BIGINT AS items,
    sum(cost_total::DECIMAL(18, 2))::DECIMAL(18, 2) AS cost_total
FROM streaming_fanout GROUP BY sink
