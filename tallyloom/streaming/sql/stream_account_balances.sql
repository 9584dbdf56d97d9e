SELECT customer_id, sum(signed_amount)::BIGINT AS balance, count(*) AS txn_count,
       max(txn_date) AS last_txn_date
FROM $account_statements GROUP BY ALL
