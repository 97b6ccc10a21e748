-- Deliveries (with a message_id) and archived orders (with an archive_id), enriched and judged.
-- uses: decoded_messages
WITH cut AS (
    SELECT *,
        string_split(customer_name, ' ') AS name_words,
        string_split(order_address, ',') AS parts,
        string_split(string_split(order_address, ', ')[2], ' ') AS post_office,
        CASE WHEN regexp_full_match(string_split(parts[1], ' ')[1], '\p{N}+')
            THEN string_split(parts[1], ' ')[1] ELSE '' END AS house,
        string_split(parts[3], ' ')[-1] AS zip,
        CASE WHEN len(parts) > 2 THEN 'civilian'
            WHEN order_address = '' THEN 'empty'
            WHEN len(post_office) > 2 THEN 'military'
            ELSE 'invalid' END AS address_kind
    FROM (FROM decoded_messages UNION ALL BY NAME SELECT *, true AS readable FROM order_archive)
), enriched AS (
    SELECT *,
        list_transform(
            CASE WHEN address_kind = 'empty' THEN ['', '', '', '', '']
                WHEN address_kind = 'military' THEN ['', parts[1]] || post_office[1:3]
                WHEN address_kind = 'invalid' THEN NULL
                WHEN parts[1] = '' THEN ['', '', parts[2], '', '']
                ELSE [house, substr(parts[1], length(house) + 1), parts[2],
                    left(parts[3], length(zip) - 1), zip] END,
            lambda piece: regexp_replace(
                piece, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g')
        ) AS pieces,
        coalesce(len(name_words) > 1, false) AS name_ok,
        CASE WHEN order_items IS NOT NULL THEN round(list_reduce(
            [cost_shipping + cost_tax] || list_transform(order_items, lambda item: item.price),
            lambda due, price: due + price), 2) END AS cost_total
    FROM cut
)
SELECT * EXCLUDE (name_words, parts, post_office, house, zip, pieces),
    CASE WHEN name_ok THEN name_words[1] END AS customer_first_name,
    name_words[2] AS customer_last_name,
    pieces[1] AS order_building_number,
    pieces[2] AS order_street_name,
    pieces[3] AS order_city,
    pieces[4] AS order_state_code,
    pieces[5] AS order_zip_code,
    CASE WHEN regexp_full_match(customer_time, '\d\d/[A-Z][a-z][a-z]/\d{4}(:\d\d){3}')
        THEN try_strptime(customer_time, '%d/%b/%Y:%H:%M:%S') END AS claimed_time,
    CASE WHEN NOT readable THEN 'bad_json'
        WHEN NOT name_ok THEN 'bad_name'
        WHEN address_kind = 'invalid' THEN 'bad_address'
        WHEN cost_total IS NULL THEN 'bad_cost' END AS reject_reason
FROM enriched
