WITH objects AS (
    SELECT source_system, landed_at, line_text, count(*) OVER (PARTITION BY source_system) AS source_lines
    FROM customer_feed_lines
    WHERE file_format = 'json' AND try(json_type(line_text)) = 'OBJECT'
)
SELECT
    source_system,
    entry.key AS field_name,
    CASE
        WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(entry.type)
        ELSE 'number'
    END AS json_type,
    count(*) AS line_count,
    count(*) / any_value(source_lines) AS share,
    min(landed_at) AS first_landed,
    max(landed_at) AS last_landed,
    CASE
        WHEN field_name NOT IN ('customer_id', 'name', 'email', 'status', 'created_at') THEN 'new_field'
        WHEN json_type NOT IN ('string', 'null') THEN 'wrong_type'
        ELSE 'expected'
    END AS verdict
FROM objects, json_each(line_text) AS entry
GROUP BY source_system, field_name, json_type
