WITH base AS (
    SELECT customer_id, struct_pack(name, email, status, created_at) AS record
    FROM customers_raw
    WHERE customer_id IS NOT NULL
    QUALIFY
        row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, email DESC, name DESC, status DESC) = 1
),
newest AS (
    SELECT customer_id, struct_pack(name, email, status, created_at) AS record, landed_at
    FROM customer_landings
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, landing_id DESC) = 1
)
SELECT
    customer_id,
    unnest(coalesce(newest.record, base.record)),
    landed_at,
    CASE
        WHEN base.customer_id IS NULL THEN 'inserted'
        WHEN landed_at IS NOT NULL AND newest.record IS DISTINCT FROM base.record THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM base
FULL JOIN newest USING (customer_id)
