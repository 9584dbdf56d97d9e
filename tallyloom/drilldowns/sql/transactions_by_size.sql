SELECT ['small', 'medium', 'large'][1 + (txn_amount >= 100)::INT + (txn_amount >= 1000)::INT]
           AS size,
       count(*) AS txn_count
FROM customer_transactions GROUP BY ALL
