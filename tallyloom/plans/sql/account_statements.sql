SELECT customer_id, txn_date, txn_type, signed_amount,
       (sum(signed_amount) OVER (PARTITION BY customer_id ORDER BY txn_date))::BIGINT AS balance
FROM $signed_transactions WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
