SELECT coalesce(region_name, 'unknown') AS region_name, count(*) AS allocations
FROM customer_nodes LEFT JOIN regions USING (region_id) GROUP BY 1
