SELECT customer_id AS account, txn_date AS booked_on, signed_amount AS amount
FROM $account_statements
