SELECT *, (start_date + to_months(1))::DATE AS first_renewal
FROM subscriptions WHERE plan_id IN (1, 2)
