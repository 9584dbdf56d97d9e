SELECT year(start_date) AS start_year, month(start_date) AS start_month, plan_id, count(*) AS starts
FROM subscriptions GROUP BY ALL
