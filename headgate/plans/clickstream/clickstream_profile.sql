SELECT count(*) AS total_events, count(DISTINCT user_id) AS unique_users, count(DISTINCT event_type) AS event_types
FROM clickstream_raw
