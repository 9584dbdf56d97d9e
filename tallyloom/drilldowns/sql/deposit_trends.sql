WITH months AS (
    SELECT customer_id, date_trunc('month', txn_date)::DATE AS month_start,
           sum(signed_amount)::BIGINT AS deposited
    FROM $account_statements WHERE txn_type = 'deposit' GROUP BY ALL
)
SELECT *, lag(deposited) OVER (PARTITION BY customer_id ORDER BY month_start) AS deposited_before
FROM months
