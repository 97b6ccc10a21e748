-- uses: split_order_address split_order_address_spec
WITH compared AS (
    SELECT order_address,
        list_filter([
            if(p.order_building_number <> a.order_building_number, 'building_number', NULL),
            if(p.order_street_name <> a.order_street_name, 'street_name', NULL),
            if(p.order_city <> a.order_city, 'city', NULL),
            if(p.order_state_code <> a.order_state_code, 'state_code', NULL),
            if(p.order_zip_code <> a.order_zip_code, 'zip_code', NULL)
        ], lambda name: name IS NOT NULL) AS changed_fields,
        CASE WHEN address_kind <> 'invalid' AND NOT address_ok THEN 'newly_rejected'
            WHEN address_kind = 'invalid' AND address_ok THEN 'newly_accepted'
            WHEN len(changed_fields) > 0 THEN 'fields_differ' END AS change
    FROM order_archive
    JOIN split_order_address p USING (archive_id) JOIN split_order_address_spec a USING (archive_id)
)
SELECT order_address, change, changed_fields, count(*) AS orders
FROM compared WHERE change IS NOT NULL GROUP BY ALL
