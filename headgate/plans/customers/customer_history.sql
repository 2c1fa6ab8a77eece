WITH starts AS (
    SELECT *
    FROM customer_landings
    WHERE customer_id IS NOT NULL
    QUALIFY row(name, email, status, created_at) IS DISTINCT FROM
        lag(row(name, email, status, created_at)) OVER (PARTITION BY customer_id ORDER BY landed_at, landing_id)
)
SELECT
    customer_id,
    row_number() OVER in_order AS version_no,
    name,
    email,
    status,
    created_at,
    landed_at AS valid_from,
    lead(landed_at) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY customer_id ORDER BY landed_at, landing_id)
