WITH classified AS (
    SELECT
        *,
        CASE WHEN json_valid(body) THEN body END AS document,
        json_extract_string(document, '$.kind') AS kind,
        kind = 'report' AND json_type(document, '$.metadata') = 'OBJECT' AS is_report,
        kind = 'log' AND json_extract_string(document, '$.level') = 'ERROR' AS is_error,
        json_extract(document, '$.metadata.passed') AS entry,
        coalesce(json_extract(entry, '$.raw_value'), entry)::VARCHAR AS passed,
        CASE WHEN is_error OR (is_report AND passed = 'false') THEN 'failed' WHEN is_report THEN 'reported' END AS said
    FROM run_messages
),
outcomes AS (
    SELECT
        tenant_id,
        run_id,
        step,
        min(recorded_at) AS started_at,
        max(recorded_at) AS finished_at,
        coalesce(last(said ORDER BY recorded_at, message_id) FILTER (said IS NOT NULL), 'silent') AS outcome
    FROM classified
    GROUP BY ALL
)
SELECT
    tenant_id,
    step,
    count(*) AS runs,
    count(*) FILTER (outcome = 'failed') AS failed_runs,
    count(*) FILTER (outcome = 'silent') AS silent_runs,
    avg(epoch(finished_at - started_at)) AS mean_seconds,
    max(finished_at) AS last_run_at,
    max(finished_at) FILTER (outcome = 'reported') AS last_success_at
FROM outcomes
GROUP BY ALL
