WITH activity AS (
    SELECT
        user_id,
        date_trunc('week', event_timestamp)::DATE AS active_week,
        min(active_week) OVER (PARTITION BY user_id) AS cohort_week
    FROM clickstream_raw
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
),
cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM activity GROUP BY cohort_week
)
SELECT
    cohort_week,
    ((active_week - cohort_week) // 7)::INTEGER AS week_no,
    cohort_users,
    count(DISTINCT user_id) AS active_users,
    active_users / cohort_users AS retention
FROM activity
JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_users
