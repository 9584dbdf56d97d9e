SELECT month(start_date) AS start_month, rpad(upper(monthname(start_date)), 9, ' ') AS month_name,
       count(customer_id) AS trial_count
FROM subscriptions WHERE plan_id = 0 GROUP BY ALL
