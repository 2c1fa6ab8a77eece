WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(landed_at)), max(landed_at), INTERVAL 1 HOUR)) AS landing_hour
    FROM customer_landings
),
appended AS (
    SELECT email, status, NULL AS landed_at FROM customers_raw
    UNION ALL
    SELECT email, status, landed_at FROM customer_landings
),
runs AS (
    SELECT
        landing_hour + INTERVAL 1 HOUR AS run_at,
        count(*) AS row_count,
        (count(*) - count(email)) / count(*) AS null_rate,
        CASE
            WHEN row_count < 1000 THEN 'failed_row_count'
            WHEN null_rate > 0.05 THEN 'failed_null_rate'
            ELSE 'passed'
        END AS validation,
        count(*) FILTER (status = 'active') AS active_customers,
        count(*) FILTER (status = 'inactive') AS inactive_customers
    FROM hours
    JOIN appended ON landed_at IS NULL OR landed_at < landing_hour + INTERVAL 1 HOUR
    GROUP BY landing_hour
)
SELECT
    runs.run_at,
    runs.row_count,
    runs.null_rate,
    runs.validation,
    report.run_at AS report_as_of,
    report.active_customers,
    report.inactive_customers
FROM runs
ASOF LEFT JOIN (SELECT * FROM runs WHERE validation = 'passed') AS report ON runs.run_at >= report.run_at
