WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(landed_at)), max(landed_at), INTERVAL 1 HOUR)) AS landing_hour
    FROM customer_landings
),
expected AS (
    SELECT source_system, unnest((SELECT list(landing_hour) FROM hours)) AS landing_hour
    FROM (SELECT DISTINCT source_system FROM customer_landings)
),
counts AS (
    SELECT source_system, landing_hour, count(landing_id) AS row_count
    FROM expected
    LEFT JOIN (SELECT *, date_trunc('hour', landed_at) AS landing_hour FROM customer_landings)
        USING (source_system, landing_hour)
    GROUP BY source_system, landing_hour
)
SELECT
    *,
    CASE WHEN count(*) OVER day_before = 24 THEN median(row_count) OVER day_before END AS baseline,
    CASE
        WHEN baseline IS NULL THEN 'no_baseline'
        WHEN row_count < baseline / 2 THEN 'low'
        WHEN row_count > baseline * 3 THEN 'high'
        ELSE 'normal'
    END AS verdict
FROM counts
WINDOW day_before AS (PARTITION BY source_system ORDER BY landing_hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
