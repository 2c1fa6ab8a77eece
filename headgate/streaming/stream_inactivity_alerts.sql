WITH activity AS (
    SELECT DISTINCT user_id, event_timestamp AS last_event_at
    FROM clickstream_raw
    WHERE user_id IS NOT NULL AND event_timestamp <= TIMESTAMP '2024-01-31 06:00:00'
)
SELECT
    user_id,
    last_event_at,
    last_event_at + INTERVAL 7 DAY AS alert_at,
    lead(last_event_at) OVER (PARTITION BY user_id ORDER BY last_event_at) AS returned_at
FROM activity
QUALIFY alert_at <= TIMESTAMP '2024-01-31 06:00:00' AND (returned_at IS NULL OR returned_at > alert_at)
