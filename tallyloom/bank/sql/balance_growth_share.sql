WITH accounts AS (
    SELECT arg_min(closing_balance, month_start)::HUGEINT AS opening,
           arg_max(closing_balance, month_start)::HUGEINT AS closing
    FROM $month_end_balances GROUP BY customer_id
)
SELECT count(*) AS customer_count,
       count(*) FILTER (20 * (closing - opening) > abs(opening)) AS grown_customers,
       (2000 * grown_customers + customer_count) // nullif(2 * customer_count, 0) / 10 AS percentage
FROM accounts
