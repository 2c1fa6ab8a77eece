WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(landed_at)), max(landed_at), INTERVAL 1 HOUR)) AS landing_hour
    FROM customer_landings
)
SELECT
    landing_hour,
    count(landing_id) AS row_count,
    count(landing_id) - count(email) AS null_emails,
    null_emails / greatest(row_count, 1) AS null_rate,
    CASE
        WHEN row_count < 1000 THEN 'failed_row_count'
        WHEN null_rate > 0.05 THEN 'failed_null_rate'
        ELSE 'passed'
    END AS validation,
    CASE WHEN validation = 'passed' THEN row_count ELSE 0 END AS published_rows
FROM hours
LEFT JOIN customer_landings ON date_trunc('hour', landed_at) = landing_hour
GROUP BY landing_hour
