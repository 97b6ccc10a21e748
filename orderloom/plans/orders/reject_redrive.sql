-- uses: rejected_orders message_objects
WITH rejects AS (
    SELECT DISTINCT message_id, reject_reason AS first_reason, body
    FROM rejected_orders JOIN message_objects USING (message_id)
), fields AS (
    SELECT *,
        body IS NOT NULL
            AND coalesce(json_type(body, '$.order_items'), 'NULL') IN ('NULL', 'ARRAY')
            AND list_has_all(['NULL', 'OBJECT'], json_type(body, '$.order_items[*]'))
            AND list_has_all(
                ['NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'], json_type(body, '$.order_items[*].price'))
            AND list_bool_and(list_transform(
                [body -> 'cost_shipping', body -> 'cost_tax'],
                lambda sent: regexp_full_match(
                    coalesce(sent::VARCHAR, 'null'), 'null|-?\d.*|"\d+(\.\d+)?"'))) AS readable,
        body ->> 'order_address' AS address,
        string_split(address, ',') AS parts,
        string_split(string_split(address, ', ')[2], ' ') AS post_office,
        regexp_extract(address, ',\s*([^,]*[^,\s])(?:\s*,\s*|\s+)[A-Z]{2}\s+(\d{5})(?:-\d{4})?\s*$',
            ['city', 'zip']) AS anchored,
        CASE WHEN len(parts) > 2
                THEN [parts[2], if(parts[1] = '', '', string_split(parts[3], ' ')[-1])]
            WHEN address = '' THEN ['', '']
            WHEN len(post_office) > 2 THEN [post_office[1], post_office[3]]
            WHEN anchored['zip'] <> '' THEN [anchored['city'], anchored['zip']] END AS place,
        round(list_reduce(
            try_cast([body ->> 'cost_shipping', body ->> 'cost_tax'] || list_transform(
                json_extract(body, '$.order_items[*]'), lambda item: item ->> 'price') AS DOUBLE[]),
            lambda due, amount: due + amount), 2) AS total
    FROM rejects
), judged AS (
    SELECT *,
        if(len(parts) > 2 OR len(post_office) > 2, list_transform(place, lambda piece:
            regexp_replace(piece, '^[\p{Z}\t-\r]+|[\p{Z}\t-\r]+$', '', 'g')), place) AS stripped,
        CASE WHEN NOT readable THEN 'bad_json'
            WHEN NOT coalesce((body ->> 'customer_name') LIKE '% %', false) THEN 'bad_name'
            WHEN place IS NULL THEN 'bad_address'
            WHEN total IS NULL OR (body ->> 'order_items') IS NULL THEN 'bad_cost'
            ELSE 'recovered' END AS outcome
    FROM fields
)
SELECT message_id, first_reason, outcome,
    unnest(CASE WHEN outcome = 'recovered' THEN {
        order_id: body ->> 'order_id', order_currency: body ->> 'order_currency',
        order_city: stripped[1], order_zip_code: stripped[2], cost_total: total
    } END)
FROM judged
