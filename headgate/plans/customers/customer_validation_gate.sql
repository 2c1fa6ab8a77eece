SELECT
    count(*) AS row_count,
    count(*) - count(email) AS null_emails,
    null_emails / greatest(row_count, 1) AS null_rate,
    CASE
        WHEN row_count < 1000 THEN 'failed_row_count'
        WHEN null_rate > 0.05 THEN 'failed_null_rate'
        ELSE 'passed'
    END AS validation,
    CASE validation
        WHEN 'failed_row_count' THEN format('Row count {:,} is below minimum threshold of 1,000', row_count)
        WHEN 'failed_null_rate'
            THEN format('Null rate {:.1f}% exceeds maximum of 5%', floor(1000 * null_emails / row_count + 0.5) / 10)
    END AS message
FROM customers_raw
