SELECT txn_type, count(*) / count(DISTINCT [customer_id]) AS avg_deposit_count,
       sum(txn_amount) / count(DISTINCT [customer_id]) FILTER (txn_amount IS NOT NULL)
           AS avg_deposit_amount
FROM customer_transactions WHERE txn_type = 'deposit' GROUP BY txn_type
