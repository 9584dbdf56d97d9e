SELECT customer_id, sum(signed_amount)::BIGINT AS deposited
FROM $signed_transactions WHERE customer_id IS NOT NULL AND txn_type = 'deposit'
GROUP BY ALL ORDER BY deposited DESC, customer_id LIMIT 10
