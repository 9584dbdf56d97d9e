WITH kept AS (FROM $daily_plans), month_ends AS (
    SELECT DISTINCT last_day(day) AS month_end
    FROM (SELECT unnest(generate_series(min(start_date), max(start_date), INTERVAL 1 DAY)) AS day
          FROM kept)
    WHERE month_end + 90 <= (SELECT max(start_date) FROM kept)
), cases AS (
    SELECT customer_id, month_end, date_trunc('month', min(start_date)) AS cohort,
           arg_max(plan_id, start_date) FILTER (start_date < date_trunc('month', month_end))
               AS from_plan_id,
           arg_max(plan_id, start_date) FILTER (start_date <= month_end) AS to_plan_id,
           if(bool_or(plan_name = 'churn' AND start_date - month_end BETWEEN 1 AND 90), 100, 0)
               AS churn
    FROM kept, month_ends GROUP BY customer_id, month_end
    HAVING from_plan_id IN (1, 2, 3) AND to_plan_id IN (1, 2, 3)
), controls AS (
    SELECT month_end, cohort, from_plan_id, avg(churn) AS control_churn
    FROM cases WHERE from_plan_id = to_plan_id GROUP BY ALL
)
SELECT from_plan_id, to_plan_id, count(*) AS switch_count, avg(churn) AS churn_rate,
       avg(control_churn) AS control_churn_rate
FROM cases JOIN controls USING (month_end, cohort, from_plan_id)
WHERE from_plan_id <> to_plan_id GROUP BY ALL
