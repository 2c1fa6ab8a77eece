WITH cells AS (
    SELECT
        source_system,
        unnest(['customer_id', 'name', 'email', 'status', 'created_at']) AS column_name,
        unnest([customer_id, name, email, status, created_at::VARCHAR]) AS value
    FROM customer_landings
)
SELECT
    source_system,
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(*) FILTER (replace(value, ' ', '') = '') AS blank_count,
    null_count / row_count AS null_rate,
    null_rate > 0.05 AS over_limit
FROM cells
GROUP BY column_name, ROLLUP (source_system)
