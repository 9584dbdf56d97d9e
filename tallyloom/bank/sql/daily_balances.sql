-- Every account's balance on every day, from its first month to the bank's last.
WITH lines AS (FROM $account_statements), calendar AS (
    SELECT customer_id,
           unnest(generate_series(date_trunc('month', min(txn_date)),
                                  (SELECT last_day(max(txn_date))::TIMESTAMP FROM lines),
                                  INTERVAL 1 DAY))::DATE AS txn_date
    FROM lines GROUP BY customer_id
), days AS (
    SELECT customer_id, txn_date, coalesce(sum(signed_amount), 0) AS change
    FROM calendar LEFT JOIN lines USING (customer_id, txn_date) GROUP BY ALL
)
SELECT *, date_trunc('month', txn_date)::DATE AS month_start,
       (sum(change) OVER (PARTITION BY customer_id ORDER BY txn_date))::BIGINT AS balance
FROM days
