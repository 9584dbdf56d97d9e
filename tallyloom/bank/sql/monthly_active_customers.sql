WITH tallies AS (
    SELECT rpad(lower(monthname(txn_date)), 9, ' ') AS month, customer_id,
           histogram(txn_type) AS types
    FROM customer_transactions GROUP BY ALL
)
SELECT month, count(customer_id) AS customer_count
FROM tallies WHERE types['deposit'] > 1 AND 1 IN (types['purchase'], types['withdrawal'])
GROUP BY ALL ORDER BY 2 DESC
