-- The day of a renewal is the running minimum of the days that the months since the start allow.
WITH billed AS (
    SELECT *, row_number() OVER history AS position,
           lead(start_date, 1, DATE '2020-12-31') OVER history AS stop
    FROM $named_changes
    WHERE year(start_date) = 2020 AND plan_name <> 'trial' AND plan_name <> 'churn'
    WINDOW history AS (PARTITION BY customer_id ORDER BY start_date, plan_id)
), cycles AS (
    SELECT *, unnest(range(if(plan_name = 'pro annual', 1, 12))) AS cycle FROM billed
), payments AS (
    SELECT *, (start_date + to_months(cycle::INT))::DATE AS anniversary,
           make_date(year(anniversary), month(anniversary), min(day(anniversary)) OVER run)
               AS paid_on
    FROM cycles
    WINDOW run AS (PARTITION BY customer_id, position ORDER BY cycle)
    QUALIFY cycle = 0 OR paid_on < stop
)
SELECT customer_id, plan_id, plan_name, paid_on AS start_date,
       (price - if(plan_id IN (2, 3) AND lag(plan_id) OVER in_order = 1,
                   (SELECT price FROM subscription_plans WHERE plan_id = 1), 0))::DECIMAL(13, 2)
           AS amount,
       rank() OVER (PARTITION BY customer_id ORDER BY paid_on) AS payment_order
FROM payments
WINDOW in_order AS (PARTITION BY customer_id ORDER BY paid_on, plan_id)
