SELECT customer_id, month_start, min(balance) AS min_balance, max(balance) AS max_balance,
       avg(balance) AS avg_balance
FROM $daily_balances GROUP BY ALL
