WITH delays AS (
    SELECT *, epoch_us(arrived_at) - epoch_us(event_timestamp) AS micros FROM clickstream_arrivals
)
SELECT
    arrived_at::DATE AS arrival_date,
    CASE
        WHEN micros IS NULL THEN 'unknown'
        WHEN micros < 0 THEN 'early'
        WHEN micros <= 60e6 THEN 'minute'
        WHEN micros <= 3600e6 THEN 'hour'
        WHEN micros <= 86400e6 THEN 'day'
        ELSE 'older'
    END AS band,
    count(*) AS event_count,
    count(*) / sum(count(*)) OVER (PARTITION BY arrival_date) AS share,
    count(DISTINCT event_timestamp::DATE) AS event_dates,
    max(micros) / 1e6 AS max_delay_seconds
FROM delays
GROUP BY arrival_date, band
