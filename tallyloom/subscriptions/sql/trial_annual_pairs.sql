-- Every pair of a trial row and an annual row of one customer.
WITH trials AS (SELECT customer_id, start_date AS trial_date FROM subscriptions WHERE plan_id = 0),
     annuals AS (SELECT customer_id, start_date AS annual_date FROM subscriptions WHERE plan_id = 3)
SELECT *, annual_date - trial_date AS gap_days FROM trials JOIN annuals USING (customer_id)
