WITH known AS (
    SELECT * FROM clickstream_raw WHERE user_id IS NOT NULL AND event_timestamp <= TIMESTAMP '2024-01-31 06:00:00'
),
windows AS (
    SELECT user_id, unnest([1, 7, 30]) AS window_days FROM (SELECT DISTINCT user_id FROM known)
)
SELECT
    windows.user_id,
    window_days,
    count(event_timestamp) AS total_events,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'signup') AS signups,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT page_url) AS unique_pages,
    min(event_timestamp) AS first_seen,
    max(event_timestamp) AS last_seen
FROM windows
LEFT JOIN known
    ON known.user_id = windows.user_id AND event_timestamp > TIMESTAMP '2024-01-31 06:00:00' - to_days(window_days)
GROUP BY windows.user_id, window_days
