SELECT count(*) FILTER (plan_id = 3 AND year(start_date) = 2020) AS upgrade_count FROM subscriptions
