SELECT CASE WHEN customer_id IS NULL THEN 'missing_customer'
            WHEN txn_date IS NULL THEN 'missing_date'
            WHEN txn_amount IS NULL THEN 'missing_amount'
            WHEN txn_type IN ('deposit', 'purchase', 'withdrawal') THEN 'accepted'
            ELSE 'unknown_type' END AS status,
       date_trunc('month', txn_date)::DATE AS month_start,
       count(*) AS row_count, sum(txn_amount)::BIGINT AS total_amount
FROM customer_transactions GROUP BY ALL
