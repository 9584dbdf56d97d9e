WITH trials AS (
    SELECT customer_id, min(start_date) AS trial_date
    FROM subscriptions WHERE plan_id = 0 GROUP BY ALL
), customers AS (
    SELECT customer_id, trial_date,
           min(start_date - trial_date) FILTER (plan_id IN (1, 2, 3)) AS days_to_paid,
           bool_or(plan_id = 3) AS went_annual, bool_or(plan_name = 'churn') AS churned
    FROM trials JOIN $named_changes USING (customer_id)
    WHERE start_date >= trial_date GROUP BY ALL
)
SELECT date_trunc('month', trial_date)::DATE AS trial_month, count(*) AS trial_customers,
       count(days_to_paid) AS paid_customers, count(*) FILTER (went_annual) AS annual_customers,
       count(*) FILTER (churned) AS churned_customers, avg(days_to_paid) AS avg_days_to_paid
FROM customers GROUP BY ALL
