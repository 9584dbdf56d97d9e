-- The cleaned plan log: complete rows, one per customer and day, each held until `next_date`.
WITH kept AS (
    SELECT customer_id, start_date, max(plan_id) AS plan_id
    FROM subscriptions WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT customer_id, start_date, plan_id, plan_name, price,
       lag(plan_id) OVER history AS previous_plan,
       lead(plan_id) OVER history AS next_plan,
       lead(start_date) OVER history AS next_date
FROM kept LEFT JOIN subscription_plans USING (plan_id)
WINDOW history AS (PARTITION BY customer_id ORDER BY start_date)
