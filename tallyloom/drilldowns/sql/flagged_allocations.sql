SELECT *, end_date = DATE '9999-12-31' AS is_open FROM customer_nodes
