WITH RECURSIVE due AS (
    SELECT customer_id, plan_id, (start_date + to_months(1))::DATE AS renewal_date,
           coalesce(next_date, max(start_date) OVER ()) AS stop
    FROM $daily_plans
    UNION ALL
    SELECT * REPLACE ((renewal_date + to_months(1))::DATE AS renewal_date)
    FROM due WHERE renewal_date < stop
)
SELECT * EXCLUDE (stop) FROM due WHERE plan_id IN (1, 2) AND renewal_date < stop
