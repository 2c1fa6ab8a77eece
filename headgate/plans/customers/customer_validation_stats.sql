SELECT
    count(*) AS row_count,
    count(*) - count(email) AS null_emails,
    null_emails / greatest(row_count, 1) AS null_rate
FROM customers_raw
