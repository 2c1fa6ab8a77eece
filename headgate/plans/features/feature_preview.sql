SELECT
    user_id,
    count(*) AS total_events,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'signup') AS signups,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT page_url) AS unique_pages,
    min(event_timestamp) AS first_seen,
    max(event_timestamp) AS last_seen
FROM clickstream_raw
GROUP BY user_id
ORDER BY user_id NULLS FIRST
LIMIT 10
