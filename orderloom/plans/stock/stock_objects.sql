-- Each stock message once, with its text as `body` if that is exactly one standard JSON object.
SELECT DISTINCT message_id, publish_time,
    CASE WHEN json_valid(value)
        AND regexp_matches(value, '^\s*\{')
        AND NOT regexp_matches(
            regexp_replace(value, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
    THEN value END AS body
FROM stock_messages
