SELECT
    status,
    count(*) AS customers,
    count(*) - count(email) AS null_emails,
    null_emails / customers AS null_rate,
    min(created_at) AS first_created,
    max(created_at) AS last_created,
    customers / sum(count(*)) OVER () AS share
FROM customers_raw
WHERE (SELECT count(*) >= 1000 AND 20 * (count(*) - count(email)) <= count(*) FROM customers_raw)
GROUP BY status
