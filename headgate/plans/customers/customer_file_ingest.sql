WITH split AS (
    SELECT
        *,
        CASE
            WHEN file_format = 'csv'
                AND regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){4}')
            THEN [
                nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
                FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
            ]
            WHEN file_format = 'json' AND try(json_type(line_text)) = 'OBJECT'
            THEN [
                CASE WHEN json_type(line_text, field) = 'VARCHAR' THEN json_extract_string(line_text, field) END
                FOR field IN ['customer_id', 'name', 'email', 'status', 'created_at']
            ]
        END AS fields
    FROM customer_feed_lines
    WHERE NOT (file_format = 'csv' AND line_no = 1)
),
judged AS (
    SELECT
        *,
        CASE
            WHEN fields IS NULL THEN 'malformed'
            WHEN fields[5] IS DISTINCT FROM strftime(try_cast(fields[5] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                THEN 'bad_timestamp'
            ELSE 'loaded'
        END AS outcome,
        CASE WHEN outcome = 'loaded' THEN fields END AS kept
    FROM split
)
SELECT
    line_id,
    source_system,
    landed_at,
    outcome,
    kept[1] AS customer_id,
    kept[2] AS name,
    kept[3] AS email,
    kept[4] AS status,
    kept[5]::TIMESTAMP AS created_at
FROM judged
