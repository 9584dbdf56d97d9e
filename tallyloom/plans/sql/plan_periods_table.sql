SELECT customer_id, start_date AS valid_from,
       lead(start_date, 1, DATE '9999-12-31') OVER history AS valid_to,
       plan_id, plan_name, lead(start_date) OVER history IS NULL AS is_current
FROM $daily_plans WHERE plan_id IS DISTINCT FROM previous_plan
WINDOW history AS (PARTITION BY customer_id ORDER BY start_date)
