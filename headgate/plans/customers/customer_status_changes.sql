WITH moves AS (
    SELECT customer_id, landed_at, lag(status) OVER in_order AS from_status, status AS to_status
    FROM customer_landings
    WHERE customer_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY landed_at, landing_id)
    QUALIFY row_number() OVER in_order > 1 AND from_status IS DISTINCT FROM to_status
)
SELECT
    from_status,
    to_status,
    count(*) AS changes,
    count(DISTINCT customer_id) AS customers,
    max(landed_at) AS last_changed
FROM moves
GROUP BY ALL
