WITH log AS (FROM subscriptions WHERE COLUMNS(*) IS NOT NULL), trials AS (
    SELECT customer_id, min(start_date) AS tried FROM log WHERE plan_id = 0 GROUP BY ALL
)
SELECT customer_id,
       first(plan_id ORDER BY start_date, plan_id) FILTER (start_date > tried) AS plan_id
FROM trials JOIN log USING (customer_id) GROUP BY customer_id
