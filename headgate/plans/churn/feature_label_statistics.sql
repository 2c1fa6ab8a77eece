WITH stayed AS (
    SELECT user_id
    FROM clickstream_raw
    WHERE user_id IS NOT NULL
        AND event_timestamp > TIMESTAMP '2024-01-24 06:00:00'
        AND event_timestamp <= TIMESTAMP '2024-01-31 06:00:00'
),
examples AS (
    SELECT
        (user_id NOT IN (SELECT user_id FROM stayed))::INTEGER AS label,
        count(*) AS total_events,
        count(*) FILTER (event_type = 'page_view') AS page_views,
        count(*) FILTER (event_type = 'click') AS clicks,
        count(*) FILTER (event_type = 'signup') AS signups,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        count(DISTINCT page_url) AS unique_pages,
        (epoch_us(TIMESTAMP '2024-01-24 06:00:00') - epoch_us(min(event_timestamp))) / 86400e6 AS tenure_days,
        (epoch_us(TIMESTAMP '2024-01-24 06:00:00') - epoch_us(max(event_timestamp))) / 86400e6 AS idle_days
    FROM clickstream_raw
    WHERE user_id IS NOT NULL AND event_timestamp <= TIMESTAMP '2024-01-24 06:00:00'
    GROUP BY user_id
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY feature ORDER BY value) + (count(*) OVER (PARTITION BY feature, value) - 1) / 2
            AS mid_rank
    FROM (UNPIVOT examples ON COLUMNS(* EXCLUDE (label)) INTO NAME feature VALUE value)
)
SELECT
    feature,
    count(*) FILTER (label = 1) AS churned_users,
    count(*) FILTER (label = 0) AS retained_users,
    avg(value) FILTER (label = 1) AS churned_mean,
    avg(value) FILTER (label = 0) AS retained_mean,
    (avg(mid_rank) FILTER (label = 1) - (churned_users + 1) / 2) / nullif(retained_users, 0) AS auc
FROM unnest(
    ['total_events', 'page_views', 'clicks', 'signups', 'purchases', 'unique_pages', 'tenure_days', 'idle_days']
) AS names (feature)
LEFT JOIN ranked USING (feature)
GROUP BY feature
