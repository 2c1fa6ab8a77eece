WITH bought AS (
    SELECT DISTINCT user_id, event_timestamp AS purchase_at
    FROM clickstream_raw
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT
    bought.user_id,
    purchase_at,
    count(event_timestamp) AS total_events,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'signup') AS signups,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT page_url) AS unique_pages,
    min(event_timestamp) AS first_seen,
    max(event_timestamp) AS last_seen
FROM bought
LEFT JOIN clickstream_raw AS earlier ON earlier.user_id = bought.user_id AND event_timestamp < purchase_at
GROUP BY bought.user_id, purchase_at
