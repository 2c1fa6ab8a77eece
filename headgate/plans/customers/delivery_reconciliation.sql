WITH announced AS (
    SELECT delivery_id, count(*) AS sent, first(declared_rows ORDER BY sent_at DESC, declared_rows DESC) AS declared
    FROM customer_deliveries
    GROUP BY delivery_id
),
arrived AS (
    SELECT delivery_id, count(*) AS landed FROM customer_landings GROUP BY delivery_id
)
SELECT
    delivery_id,
    coalesce(sent, 0) AS notices,
    declared AS declared_rows,
    coalesce(landed, 0) AS landed_rows,
    landed_rows - declared AS difference,
    CASE
        WHEN notices = 0 THEN 'unannounced'
        WHEN declared IS NULL THEN 'undeclared'
        WHEN difference = 0 THEN 'complete'
        WHEN landed_rows = 0 THEN 'missing'
        WHEN difference < 0 THEN 'short'
        ELSE 'excess'
    END AS verdict
FROM announced
FULL JOIN arrived USING (delivery_id)
