SELECT
    date_trunc('hour', event_timestamp) AS event_hour,
    event_type,
    count(*) FILTER (arrived_at <= event_timestamp + INTERVAL 1 HOUR) AS on_time_events,
    count(*) FILTER (arrived_at > event_timestamp + INTERVAL 1 HOUR) AS late_events
FROM clickstream_arrivals
WHERE event_timestamp IS NOT NULL
GROUP BY event_hour, event_type
