WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(landed_at)), max(landed_at), INTERVAL 1 HOUR)) AS landing_hour
    FROM customer_landings
),
silent AS (
    SELECT source_system, unnest((SELECT list(landing_hour) FROM hours)) AS landing_hour
    FROM (SELECT DISTINCT source_system FROM customer_landings)
    EXCEPT
    SELECT source_system, date_trunc('hour', landed_at) FROM customer_landings
),
stretches AS (
    SELECT *, landing_hour - to_hours(row_number() OVER (PARTITION BY source_system ORDER BY landing_hour)) AS stretch
    FROM silent
)
SELECT
    source_system,
    min(landing_hour) AS gap_start,
    max(landing_hour) + INTERVAL 1 HOUR AS gap_end,
    count(*) AS missed_hours,
    max(landing_hour) = (SELECT max(landing_hour) FROM hours) AS ongoing
FROM stretches
GROUP BY source_system, stretch
