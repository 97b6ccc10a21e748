WITH ends AS (
    SELECT archive_id, regexp_extract(
        order_address, '(?s)^\s*(.*?)(?:,\s*|\s+)([A-Z]{2})\s+(\d{5})(?:-\d{4})?\s*$',
        ['head', 'state', 'zip']) AS tail
    FROM order_archive
), heads AS (
    SELECT *,
        regexp_extract(tail.head, '(?s)^(?:(\d+)\s)?\s*(.*?)\s*,\s*([^,]*?)\s*$',
            ['house', 'street', 'city']) AS head,
        coalesce(head['city'] <> '', false) AS address_ok
    FROM ends
)
SELECT archive_id, address_ok,
    CASE WHEN address_ok THEN coalesce(head.house, '') END AS order_building_number,
    CASE WHEN address_ok THEN head.street END AS order_street_name,
    CASE WHEN address_ok THEN head.city END AS order_city,
    CASE WHEN address_ok THEN tail.state END AS order_state_code,
    CASE WHEN address_ok THEN tail.zip END AS order_zip_code
FROM heads
