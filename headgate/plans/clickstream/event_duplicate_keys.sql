SELECT
    event_id,
    count(*) AS copies,
    count(DISTINCT row(user_id, event_type, page_url, event_timestamp)) AS variants,
    CASE WHEN variants = 1 THEN 'exact' ELSE 'conflicting' END AS kind,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [user_id]) > 1 THEN 'user_id' END,
        CASE WHEN count(DISTINCT [event_type]) > 1 THEN 'event_type' END,
        CASE WHEN count(DISTINCT [page_url]) > 1 THEN 'page_url' END,
        CASE WHEN count(DISTINCT [event_timestamp]) > 1 THEN 'event_timestamp' END
    ) AS differing_columns
FROM clickstream_raw
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING copies > 1
