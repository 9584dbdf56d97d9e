SELECT count(node_id) AS node_count FROM (SELECT DISTINCT node_id FROM customer_nodes)
