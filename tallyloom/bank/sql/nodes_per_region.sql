SELECT region_name, count(node_id) AS node_num
FROM customer_nodes JOIN regions USING (region_id) GROUP BY ALL ORDER BY 2 DESC
