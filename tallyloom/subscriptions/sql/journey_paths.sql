WITH paths AS (
    SELECT string_agg(plan_id, '>' ORDER BY valid_from) AS path, count(*) AS step_count,
           max(valid_from) - min(valid_from) AS days
    FROM $plan_periods_table GROUP BY customer_id
)
SELECT path, step_count, count(*) AS customer_count, avg(days) AS avg_days FROM paths GROUP BY ALL
