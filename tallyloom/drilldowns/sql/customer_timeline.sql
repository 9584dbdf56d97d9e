SELECT customer_id, txn_date AS event_date, 'transaction' AS event FROM customer_transactions
UNION ALL SELECT customer_id, start_date, 'allocation' FROM customer_nodes
