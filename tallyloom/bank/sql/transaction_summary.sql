SELECT txn_type, count(*) AS txn_count, sum(txn_amount)::BIGINT AS total_amount
FROM customer_transactions GROUP BY ALL
