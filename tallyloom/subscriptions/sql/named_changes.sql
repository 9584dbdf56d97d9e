-- Every row of the plan log with the name and price of its plan, both null if that is unknown.
SELECT customer_id, plan_id, plan_name, start_date, price
FROM subscriptions LEFT JOIN subscription_plans USING (plan_id)
