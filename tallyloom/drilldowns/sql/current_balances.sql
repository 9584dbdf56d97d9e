SELECT customer_id, arg_max(balance, txn_date) AS balance
FROM $account_statements GROUP BY customer_id
