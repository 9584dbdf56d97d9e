SELECT * FROM customer_transactions WHERE txn_type = 'withdrawal' AND txn_amount >= 1000
