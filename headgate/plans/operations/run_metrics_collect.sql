WITH reports AS (
    SELECT DISTINCT *, json_extract(body, '$.metadata') AS metadata
    FROM run_messages
    WHERE try(json_extract_string(body, '$.kind') = 'report' AND json_type(body, '$.metadata') = 'OBJECT')
),
entries AS (
    SELECT
        reports.*,
        item.key AS metric,
        item.value AS entry,
        CASE WHEN item.type = 'OBJECT' THEN json_extract(item.value, '$.raw_value') ELSE item.value END AS content,
        CASE WHEN regexp_matches(content::VARCHAR, '^-?\d') THEN content::DOUBLE END AS value_number,
        CASE WHEN json_type(content) IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(content, '$') END AS value_text
    FROM reports, json_each(metadata) AS item
)
SELECT
    message_id,
    metric,
    tenant_id,
    run_id,
    step,
    recorded_at,
    CASE
        WHEN json_type(entry, '$.type') = 'VARCHAR' THEN json_extract_string(entry, '$.type')
        WHEN json_type(entry) = 'VARCHAR' THEN 'text'
        WHEN json_type(entry) = 'BOOLEAN' THEN 'bool'
        WHEN regexp_full_match(entry::VARCHAR, '-?\d+') THEN 'int'
        WHEN regexp_matches(entry::VARCHAR, '^-?\d') THEN 'float'
    END AS value_type,
    value_number,
    value_text
FROM entries
