SELECT customer_id, plan_id, plan_name, start_date,
       min(start_date) OVER (PARTITION BY customer_id) AS first_date
FROM $daily_plans QUALIFY next_date IS NULL
