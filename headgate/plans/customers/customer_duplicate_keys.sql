SELECT
    customer_id,
    count(*) AS copies,
    count(DISTINCT row(name, email, status, created_at)) AS variants,
    CASE WHEN variants = 1 THEN 'exact' ELSE 'conflicting' END AS kind,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [name]) > 1 THEN 'name' END,
        CASE WHEN count(DISTINCT [email]) > 1 THEN 'email' END,
        CASE WHEN count(DISTINCT [status]) > 1 THEN 'status' END,
        CASE WHEN count(DISTINCT [created_at]) > 1 THEN 'created_at' END
    ) AS differing_columns
FROM customers_raw
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING copies > 1
