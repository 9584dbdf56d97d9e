SELECT customer_id, start_date, plan_id,
       count(*) OVER (PARTITION BY customer_id ORDER BY start_date) AS change_number
FROM $daily_plans
