WITH steps AS (
    FROM subscriptions
    WINDOW history AS (PARTITION BY customer_id ORDER BY start_date NULLS LAST, plan_id NULLS LAST)
    QUALIFY plan_id = 2 AND lead(plan_id) OVER history = 1
)
SELECT count(*) FILTER (year(start_date) = 2020) AS downgrade_count FROM steps
