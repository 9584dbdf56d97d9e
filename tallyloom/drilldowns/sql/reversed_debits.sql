SELECT * EXCLUDE (signed_amount) FROM $signed_transactions
WHERE txn_amount < 0 AND signed_amount > 0
