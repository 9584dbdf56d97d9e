SELECT customer_id, low.plan_id, min(high.start_date) - min(low.start_date) AS days
FROM subscriptions low JOIN subscriptions high USING (customer_id)
WHERE high.plan_id = low.plan_id + 1 GROUP BY ALL HAVING days IS NOT NULL
