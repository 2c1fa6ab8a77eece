WITH weekly AS (
    SELECT
        event_timestamp > TIMESTAMP '2024-01-24 06:00:00' AS is_current,
        count(*) AS total_events,
        count(*) FILTER (event_type = 'page_view') AS page_views,
        count(*) FILTER (event_type = 'click') AS clicks,
        count(*) FILTER (event_type = 'signup') AS signups,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        count(DISTINCT page_url) AS unique_pages
    FROM clickstream_raw
    WHERE user_id IS NOT NULL
        AND event_timestamp > TIMESTAMP '2024-01-17 06:00:00'
        AND event_timestamp <= TIMESTAMP '2024-01-31 06:00:00'
    GROUP BY is_current, user_id
),
cells AS (
    SELECT *, CASE WHEN value = 0 THEN 0 ELSE least(length(bin(value)), 7) END AS bin_no
    FROM (UNPIVOT weekly ON COLUMNS(* EXCLUDE (is_current)) INTO NAME feature VALUE value)
),
bins AS (
    SELECT
        feature,
        count(*) FILTER (NOT is_current) AS old_users,
        count(*) FILTER (is_current) AS new_users,
        sum(value) FILTER (NOT is_current) AS old_total,
        sum(value) FILTER (is_current) AS new_total,
        (old_users + 1) / (sum(old_users) OVER (PARTITION BY feature) + 8) AS p,
        (new_users + 1) / (sum(new_users) OVER (PARTITION BY feature) + 8) AS q
    FROM (
        SELECT feature, unnest(range(8)) AS bin_no
        FROM unnest(['total_events', 'page_views', 'clicks', 'signups', 'purchases', 'unique_pages']) AS names (feature)
    )
    LEFT JOIN cells USING (feature, bin_no)
    GROUP BY feature, bin_no
)
SELECT
    feature,
    sum(old_users)::BIGINT AS baseline_users,
    sum(new_users)::BIGINT AS current_users,
    sum(old_total) / baseline_users AS baseline_mean,
    sum(new_total) / current_users AS current_mean,
    sum((q - p) * ln(q / p)) AS psi,
    psi > 0.2 AS drifted
FROM bins
GROUP BY feature
