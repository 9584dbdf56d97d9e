-- The distinct valid stays, numbered in each customer's order.
SELECT *, row_number() OVER (PARTITION BY customer_id
                             ORDER BY start_date, end_date, region_id, node_id) AS position
FROM (SELECT DISTINCT * FROM customer_nodes WHERE COLUMNS(*) IS NOT NULL)
WHERE end_date >= start_date
