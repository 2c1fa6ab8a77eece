WITH pauses AS (
    SELECT
        *,
        event_timestamp > lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) + INTERVAL 30 MINUTE
            AS after_pause
    FROM clickstream_raw
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS session_no
    FROM pauses
),
visits AS (
    SELECT
        user_id,
        count(*) AS event_count,
        bool_or(event_type = 'purchase') AS bought,
        (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1e6 AS length
    FROM numbered
    GROUP BY user_id, session_no
)
SELECT
    user_id,
    count(*) AS sessions,
    count(*) FILTER (event_count = 1) AS bounces,
    count(*) FILTER (bought) AS purchase_sessions,
    max(event_count) AS max_session_events,
    avg(length) AS mean_session_seconds
FROM visits
GROUP BY user_id
