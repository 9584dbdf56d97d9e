-- Every customer's yearly value and paying status at each month's end, and at the one before.
SELECT month_start,
       coalesce(price * CASE WHEN plan_id IN (1, 2) THEN 12 WHEN plan_id = 3 THEN 1 END, 0) AS now,
       lag(now, 1, 0) OVER months AS was,
       plan_id IN (1, 2, 3) AS pays,
       lag(pays, 1, false) OVER months AS paid
FROM $monthly_plans
WINDOW months AS (PARTITION BY customer_id ORDER BY month_start)
