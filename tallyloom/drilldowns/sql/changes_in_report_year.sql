SELECT * FROM subscriptions WHERE year(start_date) = 2020
