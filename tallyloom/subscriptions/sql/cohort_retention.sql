WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(start_date))::DATE AS cohort_month
    FROM $daily_plans WHERE plan_id IN (1, 2, 3) GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, month_start) AS months_since,
       count(*) AS cohort_size, count(*) FILTER (plan_id IN (1, 2, 3)) AS retained,
       100 * retained / cohort_size AS retention_rate
FROM cohorts JOIN $monthly_plans USING (customer_id)
WHERE month_start >= cohort_month GROUP BY cohort_month, month_start
