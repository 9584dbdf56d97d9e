-- In cents: a balance times its yearly percentage, summed over the days and divided by 36500.
WITH RECURSIVE days AS MATERIALIZED (FROM $daily_balances), postings AS (
    SELECT customer_id, (min(month_start) - INTERVAL 1 MONTH)::DATE AS month_start,
           NULL::HUGEINT AS cents, 0::HUGEINT AS to_date, NULL::BIGINT AS booked
    FROM days GROUP BY customer_id
    UNION ALL
    SELECT customer_id, month_start,
           sign(accrued) * ((2 * abs(accrued) + 36500) // 73000) AS posted,
           earlier + posted, booked
    FROM (SELECT days.customer_id, days.month_start, postings.to_date AS earlier,
                 arg_max(balance, txn_date) AS booked,
                 sum((balance::HUGEINT * 100 + postings.to_date)
                     * if(balance::HUGEINT * 100 + postings.to_date > 0, 6, 18)) AS accrued
          FROM postings JOIN days ON days.customer_id = postings.customer_id
              AND days.month_start = postings.month_start + INTERVAL 1 MONTH
          GROUP BY ALL)
)
SELECT customer_id, month_start, (cents::DECIMAL(30) * 0.01)::DECIMAL(38, 2) AS interest,
       (booked + to_date::DECIMAL(30) * 0.01)::DECIMAL(38, 2) AS closing_balance
FROM postings WHERE cents IS NOT NULL
