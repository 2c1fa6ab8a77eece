WITH all_events AS (
    SELECT *, true AS is_raw FROM clickstream_raw
    UNION ALL BY NAME
    SELECT *, false AS is_raw FROM clickstream_arrivals
),
versions (version, raw_max, feature_max, missing_users, event_gap) AS (
    SELECT
        'previous',
        max(event_timestamp),
        max(event_timestamp) FILTER (is_raw),
        count(DISTINCT [user_id]) - count(DISTINCT [user_id]) FILTER (is_raw),
        count(*) FILTER (NOT is_raw)
    FROM all_events
    UNION ALL
    SELECT 'current', max(event_timestamp), max(event_timestamp), 0, 0 FROM all_events
)
SELECT
    *,
    raw_max IS NULL OR coalesce(feature_max >= raw_max - INTERVAL 24 HOUR, false) AS fresh,
    missing_users = 0 AND event_gap = 0 AS complete,
    fresh AND complete AS ready
FROM versions
