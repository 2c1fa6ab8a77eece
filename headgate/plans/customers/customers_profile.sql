SELECT
    count(*) AS total_rows,
    count(*) - count(email) AS null_emails,
    floor(10000 * null_emails / nullif(total_rows, 0) + 0.5) / 100 AS null_pct,
    count(DISTINCT status) AS status_values
FROM customers_raw
