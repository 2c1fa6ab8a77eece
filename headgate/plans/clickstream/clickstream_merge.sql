WITH all_events AS (
    SELECT *, true AS is_raw FROM clickstream_raw
    UNION ALL BY NAME
    SELECT *, false AS is_raw FROM clickstream_arrivals
)
SELECT
    event_id,
    user_id,
    event_type,
    page_url,
    event_timestamp,
    event_timestamp::DATE AS event_date,
    CASE WHEN is_raw THEN 'raw' ELSE 'arrival' END AS origin
FROM all_events
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY is_raw DESC, arrived_at, event_timestamp, user_id, event_type, page_url
) = 1
