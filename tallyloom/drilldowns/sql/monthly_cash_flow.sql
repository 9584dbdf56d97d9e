SELECT date_trunc('month', txn_date)::DATE AS month_start,
       coalesce(sum(txn_amount) FILTER (txn_type = 'deposit'), 0)::BIGINT AS deposit_amount,
       coalesce(sum(txn_amount) FILTER (txn_type = 'purchase'), 0)::BIGINT AS purchase_amount,
       coalesce(sum(txn_amount) FILTER (txn_type = 'withdrawal'), 0)::BIGINT AS withdrawal_amount
FROM customer_transactions GROUP BY ALL
