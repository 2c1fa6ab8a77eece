WITH viewed AS (
    SELECT user_id, min(event_timestamp) AS reached_at
    FROM clickstream_raw
    WHERE event_type = 'page_view' AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY user_id
),
clicked AS (
    SELECT user_id, min(event_timestamp) AS reached_at
    FROM clickstream_raw JOIN viewed USING (user_id)
    WHERE event_type = 'click' AND event_timestamp > viewed.reached_at
    GROUP BY user_id
),
signed_up AS (
    SELECT user_id, min(event_timestamp) AS reached_at
    FROM clickstream_raw JOIN clicked USING (user_id)
    WHERE event_type = 'signup' AND event_timestamp > clicked.reached_at
    GROUP BY user_id
),
purchased AS (
    SELECT DISTINCT user_id
    FROM clickstream_raw JOIN signed_up USING (user_id)
    WHERE event_type = 'purchase' AND event_timestamp > signed_up.reached_at
),
steps (step_no, event_type, users) AS (
    SELECT 1, 'page_view', count(*) FROM viewed
    UNION ALL SELECT 2, 'click', count(*) FROM clicked
    UNION ALL SELECT 3, 'signup', count(*) FROM signed_up
    UNION ALL SELECT 4, 'purchase', count(*) FROM purchased
)
SELECT *, users / nullif(lag(users) OVER (ORDER BY step_no), 0) AS conversion
FROM steps
