WITH customers AS (
    SELECT
        count(*) AS total,
        count(DISTINCT [status]) AS statuses,
        total >= 1000 AND 20 * (total - count(email)) <= total AS passed
    FROM customers_raw
),
users AS (
    SELECT max(event_timestamp) > TIMESTAMP '2024-01-24 06:00:00' AS stayed
    FROM clickstream_raw
    WHERE user_id IS NOT NULL AND event_timestamp <= TIMESTAMP '2024-01-31 06:00:00'
    GROUP BY user_id
    HAVING min(event_timestamp) <= TIMESTAMP '2024-01-24 06:00:00'
),
steps (chain, step, state, handled) AS (
    SELECT 'customers', 'raw', 'succeeded', total FROM customers
    UNION ALL SELECT 'customers', 'validate', if(passed, 'succeeded', 'failed'), total FROM customers
    UNION ALL SELECT 'customers', 'report', if(passed, 'succeeded', 'blocked'), statuses FROM customers
    UNION ALL SELECT 'clickstream', 'raw', 'succeeded', count(*) FROM clickstream_raw
    UNION ALL SELECT 'clickstream', 'features', 'succeeded', count(DISTINCT [user_id]) FROM clickstream_raw
    UNION ALL SELECT 'clickstream', 'train', if(count(DISTINCT stayed) = 2, 'succeeded', 'skipped'), count(*) FROM users
)
SELECT chain, step, state, CASE WHEN state = 'succeeded' THEN handled END AS row_count
FROM steps
