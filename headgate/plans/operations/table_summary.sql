WITH cells AS (
    SELECT
        unnest(['customer_id', 'name', 'email', 'status', 'created_at']) AS column_name,
        unnest([customer_id, name, email, status, strftime(created_at, '%Y-%m-%d %H:%M:%S.%f')]) AS value
    FROM customers_raw
    UNION ALL
    SELECT
        unnest(['event_id', 'user_id', 'event_type', 'page_url', 'event_timestamp']),
        unnest([event_id, user_id, event_type, page_url, strftime(event_timestamp, '%Y-%m-%d %H:%M:%S.%f')])
    FROM clickstream_raw
),
declared (table_name, column_name) AS (
    SELECT 'customers_raw', unnest(['customer_id', 'name', 'email', 'status', 'created_at'])
    UNION ALL
    SELECT 'clickstream_raw', unnest(['event_id', 'user_id', 'event_type', 'page_url', 'event_timestamp'])
)
SELECT
    table_name,
    column_name,
    if(column_name IN ('created_at', 'event_timestamp'), 'timestamp_ntz', 'string') AS data_type,
    count(cells.column_name) AS row_count,
    row_count - count(value) AS null_count,
    null_count / greatest(row_count, 1) AS null_rate,
    count(DISTINCT value) AS distinct_count,
    min(value) AS min_value,
    max(value) AS max_value
FROM declared
LEFT JOIN cells USING (column_name)
GROUP BY table_name, column_name
