WITH months AS (
    SELECT customer_id, rpad(lower(monthname(txn_date)), 9, ' ') AS month,
           sum(signed_amount) AS net,
           count(txn_amount) = 0 AND count(txn_type) = count(*) AND min(txn_type) = max(txn_type)
               AND min(txn_type) IN ('deposit', 'purchase', 'withdrawal') AS is_missing
    FROM $signed_transactions GROUP BY 1, 2
)
SELECT customer_id, month, (sum(if(is_missing, NULL, net)) OVER by_name)::BIGINT AS closing_balance
FROM months WINDOW by_name AS (PARTITION BY customer_id ORDER BY month NULLS LAST)
