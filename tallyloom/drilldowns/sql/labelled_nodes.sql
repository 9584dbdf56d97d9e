SELECT region_id, node_id, concat_ws('/', region_name, node_id) AS label, count(*) AS allocations
FROM customer_nodes LEFT JOIN regions USING (region_id) GROUP BY ALL
