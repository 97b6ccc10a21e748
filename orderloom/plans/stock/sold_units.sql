-- One row per unit that a stock message lists.
-- uses: stock_objects
WITH entries AS (
    SELECT message_id, publish_time, unnest(json_extract(body, '$.item_list[*]')) AS entry,
        generate_subscripts(json_extract(body, '$.item_list[*]'), 1) AS position
    FROM stock_objects
)
SELECT message_id, publish_time AS sold_at, position,
    if(json_type(entry) = 'VARCHAR', entry ->> '$', format('{:0>5}', entry::VARCHAR)) AS item_id
FROM entries WHERE json_type(entry) = 'VARCHAR' OR regexp_full_match(entry::VARCHAR, '\d+')
