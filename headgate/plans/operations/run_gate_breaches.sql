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
),
depends (step, upstream, position) AS (
    VALUES
        ('validate_customers', 'land_customers', 1),
        ('customer_report', 'land_customers', 1),
        ('customer_report', 'validate_customers', 2),
        ('build_features', 'land_events', 1),
        ('train_model', 'land_events', 1),
        ('train_model', 'build_features', 2)
)
SELECT ran.tenant_id, ran.run_id, ran.step, ran.finished_at, arg_min(upstream, position) AS failed_step
FROM outcomes AS ran
JOIN depends USING (step)
JOIN outcomes AS failed ON (failed.tenant_id, failed.run_id, failed.step) = (ran.tenant_id, ran.run_id, upstream)
WHERE ran.outcome = 'reported' AND failed.outcome = 'failed'
GROUP BY ALL
