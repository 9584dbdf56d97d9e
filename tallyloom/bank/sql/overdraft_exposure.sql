SELECT month_start, count(*) AS accounts, count(*) FILTER (balance < 0) AS overdrawn_accounts,
       coalesce(-sum(balance) FILTER (balance < 0), 0)::BIGINT AS owed,
       coalesce(sum(balance) FILTER (balance > 0), 0)::BIGINT AS held
FROM $daily_balances WHERE txn_date = last_day(txn_date) GROUP BY ALL
