SELECT * FROM customer_transactions WHERE txn_type NOT IN ('deposit', 'purchase', 'withdrawal')
