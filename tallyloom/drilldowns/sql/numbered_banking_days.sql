SELECT DISTINCT customer_id, txn_date, txn_type,
       dense_rank() OVER (PARTITION BY customer_id ORDER BY txn_date) AS day_number
FROM $account_statements WHERE txn_type IN ('deposit', 'purchase', 'withdrawal')
