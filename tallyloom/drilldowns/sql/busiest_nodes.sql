SELECT region_id, node_id, count(*) AS allocations,
       rank() OVER (PARTITION BY region_id ORDER BY count(*) DESC) AS rank
FROM customer_nodes GROUP BY region_id, node_id
