SELECT
    as_of,
    user_id,
    count(*) AS total_events,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'signup') AS signups,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT page_url) AS unique_pages,
    min(event_timestamp) AS first_seen,
    max(event_timestamp) AS last_seen
FROM generate_series(TIMESTAMP '2024-01-02 06:00:00', TIMESTAMP '2024-01-31 06:00:00', INTERVAL 1 DAY) AS runs (as_of)
JOIN clickstream_raw ON event_timestamp <= as_of
GROUP BY as_of, user_id
