SELECT customer_id, sum(signed_amount)::BIGINT AS saved,
       100 * saved / nullif(sum(txn_amount) FILTER (txn_type = 'deposit'), 0) AS rate
FROM $signed_transactions GROUP BY customer_id
