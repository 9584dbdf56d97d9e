SELECT region_name, count(DISTINCT customer_id) AS customer_num
FROM customer_nodes JOIN regions USING (region_id) GROUP BY ALL ORDER BY 2 DESC
