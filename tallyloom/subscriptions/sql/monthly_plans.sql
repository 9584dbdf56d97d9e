-- Every customer's plan at the end of every month, from their first up to the last in the log.
WITH log AS (FROM $daily_plans), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(start_date)), max(start_date)::TIMESTAMP,
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM log
)
SELECT month_start, customer_id, plan_id, price
FROM months JOIN log
  ON start_date <= last_day(month_start) AND coalesce(next_date, 'infinity') > last_day(month_start)
