SELECT
    event_timestamp::DATE AS event_date,
    count(*) AS row_count,
    count(*) - count(user_id) AS null_users,
    null_users / row_count AS null_rate,
    count(event_id) - count(DISTINCT event_id) AS repeated_ids,
    count(*) FILTER (coalesce(event_type, '') NOT IN ('page_view', 'click', 'signup', 'purchase')) AS unknown_types,
    CASE
        WHEN row_count < 1000 THEN 'failed_row_count'
        WHEN null_rate > 0.05 THEN 'failed_null_rate'
        ELSE 'passed'
    END AS validation
FROM clickstream_raw
GROUP BY event_date
