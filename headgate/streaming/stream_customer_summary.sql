WITH current_records AS (
    SELECT *
    FROM customer_landings
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, landing_id DESC) = 1
)
SELECT
    status,
    count(*) AS customers,
    count(*) - count(email) AS null_emails,
    null_emails / customers AS null_rate,
    customers / sum(count(*)) OVER () AS share
FROM current_records
GROUP BY status
