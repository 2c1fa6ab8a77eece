WITH versions (version, row_count, total_events) AS (
    SELECT 1, count(DISTINCT [user_id]), count(*) FROM clickstream_raw
    UNION ALL
    SELECT 2, count(DISTINCT [user_id]), count(*)
    FROM (SELECT user_id FROM clickstream_raw UNION ALL SELECT user_id FROM clickstream_arrivals)
)
SELECT version, row_count, 8::BIGINT AS feature_count, total_events, version = 2 AS is_current
FROM versions
