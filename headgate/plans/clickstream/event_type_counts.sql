SELECT event_type, count(*) AS cnt
FROM clickstream_raw
GROUP BY event_type
ORDER BY cnt DESC, event_type NULLS FIRST
