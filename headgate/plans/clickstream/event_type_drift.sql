WITH timed AS (
    SELECT event_timestamp::DATE AS happened, event_type FROM clickstream_raw WHERE event_timestamp IS NOT NULL
),
counts AS (
    SELECT
        event_date,
        event_type,
        count(*) FILTER (happened = event_date) AS event_count,
        count(*) FILTER (happened < event_date) AS baseline_count
    FROM (SELECT DISTINCT happened AS event_date FROM timed)
    JOIN timed ON happened BETWEEN event_date - 7 AND event_date
    GROUP BY ALL
)
SELECT
    event_date,
    event_type,
    event_count,
    event_count / sum(event_count) OVER (PARTITION BY event_date) AS share,
    baseline_count / nullif(sum(baseline_count) OVER (PARTITION BY event_date), 0) AS baseline_share,
    CASE
        WHEN baseline_share IS NULL THEN 'no_baseline'
        WHEN share - baseline_share > 0.1 THEN 'rose'
        WHEN share - baseline_share < -0.1 THEN 'fell'
        ELSE 'normal'
    END AS verdict
FROM counts
