SELECT count(customer_id) AS unique_customer FROM (SELECT DISTINCT customer_id FROM subscriptions)
