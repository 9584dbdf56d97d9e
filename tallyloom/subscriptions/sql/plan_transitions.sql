SELECT date_trunc('month', next_date)::DATE AS month_start,
       plan_id AS from_plan_id, next_plan AS to_plan_id,
       count(*) AS transition_count, count(DISTINCT customer_id) AS customer_count,
       avg(next_date - start_date) AS avg_days
FROM $daily_plans WHERE next_plan <> plan_id GROUP BY ALL
