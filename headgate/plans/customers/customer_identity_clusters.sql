WITH RECURSIVE holders AS (
    SELECT DISTINCT
        customer_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM (SELECT customer_id, email FROM customers_raw UNION ALL SELECT customer_id, email FROM customer_landings)
    WHERE customer_id IS NOT NULL
),
spokes AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY address) AS hub FROM holders WHERE address LIKE '%@%'
),
links (customer_id, neighbour) AS (
    SELECT customer_id, hub FROM spokes UNION SELECT hub, customer_id FROM spokes
),
-- Only an id without a lesser neighbour can be the least of its cluster.
reached (origin, customer_id) AS (
    SELECT customer_id, customer_id
    FROM holders
    WHERE customer_id NOT IN (SELECT customer_id FROM links WHERE neighbour < customer_id)
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (customer_id) WHERE neighbour > origin
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY customer_id
