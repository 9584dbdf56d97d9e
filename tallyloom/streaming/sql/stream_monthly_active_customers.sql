WITH tallies AS (
    SELECT date_trunc('month', txn_date)::DATE AS month_start, customer_id,
           histogram(txn_type) AS types
    FROM $account_statements GROUP BY ALL
)
SELECT month_start, count(*) AS customer_count
FROM tallies WHERE types['deposit'] > 1 AND 1 IN (types['purchase'], types['withdrawal'])
GROUP BY ALL
