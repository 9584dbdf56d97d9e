SELECT customer_id, next_date AS downgrade_date, start_date AS pro_start_date,
       next_date - start_date AS days_on_pro
FROM $daily_plans WHERE plan_id = 2 AND next_plan = 1
