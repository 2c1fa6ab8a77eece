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
    tenant_id,
    step,
    metric,
    run_id,
    recorded_at,
    value_number,
    value_text,
    count(*) OVER (PARTITION BY tenant_id, step, metric) AS reports
FROM entries
QUALIFY row_number() OVER (PARTITION BY tenant_id, step, metric ORDER BY recorded_at DESC, message_id DESC) = 1
