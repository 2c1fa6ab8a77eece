WITH all_events AS (
    SELECT *, true AS is_raw FROM clickstream_raw
    UNION ALL BY NAME
    SELECT *, false AS is_raw FROM clickstream_arrivals
),
features AS (
    SELECT
        version,
        user_id,
        count(*) AS total_events,
        count(*) FILTER (event_type = 'page_view') AS page_views,
        count(*) FILTER (event_type = 'click') AS clicks,
        count(*) FILTER (event_type = 'signup') AS signups,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        count(DISTINCT page_url) AS unique_pages,
        min(event_timestamp) AS first_seen,
        max(event_timestamp) AS last_seen
    FROM (SELECT *, unnest(CASE WHEN is_raw THEN [1, 2] ELSE [2] END) AS version FROM all_events)
    GROUP BY version, user_id
)
SELECT
    b.user_id,
    CASE WHEN a.version IS NULL THEN 'inserted' ELSE 'updated' END AS action,
    CASE WHEN action = 'updated' THEN concat_ws(
        ',',
        CASE WHEN a.total_events <> b.total_events THEN 'total_events' END,
        CASE WHEN a.page_views <> b.page_views THEN 'page_views' END,
        CASE WHEN a.clicks <> b.clicks THEN 'clicks' END,
        CASE WHEN a.signups <> b.signups THEN 'signups' END,
        CASE WHEN a.purchases <> b.purchases THEN 'purchases' END,
        CASE WHEN a.unique_pages <> b.unique_pages THEN 'unique_pages' END,
        CASE WHEN a.first_seen IS DISTINCT FROM b.first_seen THEN 'first_seen' END,
        CASE WHEN a.last_seen IS DISTINCT FROM b.last_seen THEN 'last_seen' END
    ) END AS changed_features,
    b.total_events - coalesce(a.total_events, 0) AS added_events,
    b.unique_pages - coalesce(a.unique_pages, 0) AS added_pages
FROM (SELECT * FROM features WHERE version = 2) AS b
LEFT JOIN (SELECT * FROM features WHERE version = 1) AS a ON a.user_id IS NOT DISTINCT FROM b.user_id
WHERE changed_features IS DISTINCT FROM ''
