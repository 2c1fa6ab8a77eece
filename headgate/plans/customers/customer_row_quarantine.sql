SELECT
    *,
    concat_ws(
        ',',
        CASE WHEN replace(coalesce(customer_id, ''), ' ', '') = '' THEN 'missing_id' END,
        CASE WHEN email IS NULL THEN 'null_email' END,
        CASE WHEN email LIKE '% %' OR email LIKE '%@%@%' OR email NOT LIKE '_%@_%' THEN 'bad_email' END,
        CASE WHEN coalesce(status, '') NOT IN ('active', 'inactive') THEN 'unknown_status' END,
        CASE WHEN created_at IS NULL OR created_at > TIMESTAMP '2024-01-31 06:00:00' THEN 'bad_created_at' END
    ) AS reasons
FROM customers_raw
WHERE reasons <> ''
