WITH counts AS (
    SELECT
        count(*) AS row_count,
        (count(*) - count(email)) / greatest(count(*), 1) AS null_rate,
        count(customer_id) - count(DISTINCT customer_id) AS repeats
    FROM customers_raw
),
verdicts (rule, observed, threshold, passed, blocking, expected) AS (
    SELECT 'min_rows', row_count::DOUBLE, 1000::DOUBLE, row_count >= 1000, true, 'at least 1000' FROM counts
    UNION ALL
    SELECT 'max_null_rate', null_rate, 0.05, null_rate <= 0.05, true, 'at most 0.05' FROM counts
    UNION ALL
    SELECT 'unique_key', repeats, 0, repeats = 0, false, 'at most 0' FROM counts
)
SELECT
    * EXCLUDE (expected),
    CASE WHEN bool_and(passed OR NOT blocking) OVER () THEN (SELECT row_count FROM counts) ELSE 0 END AS published_rows,
    CASE WHEN NOT passed THEN rule || ' should be ' || expected END AS message
FROM verdicts
