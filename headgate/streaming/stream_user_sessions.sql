WITH pauses AS (
    SELECT
        *,
        event_timestamp > lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) + INTERVAL 30 MINUTE
            AS after_pause
    FROM clickstream_arrivals
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS session_no
    FROM pauses
)
SELECT
    user_id,
    min(event_timestamp) AS session_start,
    max(event_timestamp) AS session_end,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered
GROUP BY user_id, session_no
