SELECT customer_id, txn_date, sum(signed_amount)::BIGINT AS net_change, balance
FROM $account_statements GROUP BY ALL
