WITH days AS (
    SELECT *, min(txn_date) FILTER (balance >= 0)
                  OVER (PARTITION BY customer_id ORDER BY txn_date DESC) AS recovered_date
    FROM $account_statements
)
SELECT customer_id, min(txn_date) AS start_date, recovered_date, min(balance) AS lowest_balance
FROM days WHERE balance < 0 GROUP BY ALL
