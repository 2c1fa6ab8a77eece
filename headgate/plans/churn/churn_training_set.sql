WITH stayed AS (
    SELECT user_id
    FROM clickstream_raw
    WHERE user_id IS NOT NULL
        AND event_timestamp > TIMESTAMP '2024-01-24 06:00:00'
        AND event_timestamp <= TIMESTAMP '2024-01-31 06:00:00'
)
SELECT
    user_id,
    count(*) AS total_events,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'signup') AS signups,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT page_url) AS unique_pages,
    min(event_timestamp) AS first_seen,
    max(event_timestamp) AS last_seen,
    (user_id NOT IN (SELECT user_id FROM stayed))::INTEGER AS label
FROM clickstream_raw
WHERE user_id IS NOT NULL AND event_timestamp <= TIMESTAMP '2024-01-24 06:00:00'
GROUP BY user_id
