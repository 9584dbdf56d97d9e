SELECT customer_id, month_start, sum(change)::BIGINT AS net_change,
       arg_max(balance, txn_date) AS closing_balance
FROM $daily_balances GROUP BY ALL
