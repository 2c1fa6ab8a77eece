SELECT
    source_system,
    date_trunc('hour', landed_at) - to_hours(hours_back) AS window_start,
    count(*) AS row_count,
    count(*) - count(email) AS null_emails,
    null_emails / row_count AS null_rate,
    null_rate > 0.05 AS alert
FROM (SELECT *, unnest([0, 1, 2]) AS hours_back FROM customer_landings)
GROUP BY source_system, window_start
