SELECT upper(txn_type) AS txn_type, count(DISTINCT [txn_type]) AS spellings, count(*) AS txn_count
FROM customer_transactions GROUP BY 1
