SELECT * FROM customer_nodes
