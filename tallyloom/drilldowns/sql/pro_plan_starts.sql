SELECT * FROM subscriptions WHERE plan_id = 2 OR plan_id = 3
