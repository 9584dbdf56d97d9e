WITH months AS (
    SELECT date_trunc('month', start_date)::DATE AS month_start, plan_id, plan_name,
           count(*) AS payment_count, count(DISTINCT customer_id) AS payer_count,
           coalesce(sum(amount), 0) AS revenue
    FROM $payment_schedule GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY plan_id ORDER BY month_start) AS revenue_to_date
FROM months
