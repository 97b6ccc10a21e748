-- Deliveries with their payload as `body`, if it is exactly one standard JSON object.
-- DuckDB also accepts trailing commas, NaN and Infinity, so those are looked for outside strings.
SELECT * EXCLUDE (text),
    CASE WHEN json_valid(text)
        AND regexp_matches(text, '^\s*\{')
        AND NOT regexp_matches(
            regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
    THEN text END AS body
FROM (SELECT *, try(decode(value)) AS text FROM order_messages)
