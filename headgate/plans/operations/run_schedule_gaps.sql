WITH runs AS (
    SELECT
        tenant_id,
        CASE
            WHEN step IN ('land_customers', 'validate_customers', 'customer_report') THEN 'customers'
            WHEN step IN ('land_events', 'build_features', 'train_model') THEN 'clickstream'
        END AS chain,
        min(recorded_at) AS started_at
    FROM run_messages
    GROUP BY tenant_id, run_id, chain
),
due_times AS (
    SELECT
        *,
        to_hours(period_hours) AS period,
        unnest(generate_series(first_due, least(last_due, TIMESTAMP '2024-02-04 06:00:00' - period), period)) AS due
    FROM run_schedules
    WHERE period_hours >= 1
),
missed AS (
    SELECT *, due - period * row_number() OVER (PARTITION BY schedule_id ORDER BY due) AS stretch
    FROM due_times
    ANTI JOIN runs
        ON runs.tenant_id = due_times.tenant_id
        AND runs.chain = due_times.chain
        AND started_at >= due
        AND started_at < due + period
)
SELECT schedule_id, tenant_id, chain, min(due) AS first_missed, max(due) AS last_missed, count(*) AS missed_runs
FROM missed
GROUP BY schedule_id, tenant_id, chain, stretch
