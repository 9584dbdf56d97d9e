-- Every transaction with what it adds to the balance.
SELECT *, coalesce(txn_amount * CASE WHEN txn_type = 'deposit' THEN 1
                                     WHEN txn_type IN ('purchase', 'withdrawal') THEN -1 END,
                   0) AS signed_amount
FROM customer_transactions
