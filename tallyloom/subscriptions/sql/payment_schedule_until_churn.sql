WITH cycles AS (
    SELECT *, unnest(range(0, 12 * (2021 - year(start_date)), if(plan_id = 3, 12, 1))) AS months
    FROM $daily_plans WHERE plan_id IN (1, 2, 3)
), payments AS (
    SELECT *, (start_date + to_months(months::INT))::DATE AS payment_date,
           if(months = 0 AND plan_id > 1 AND previous_plan = 1,
              (SELECT price FROM subscription_plans WHERE plan_id = 1), 0) AS credit
    FROM cycles
)
SELECT customer_id, payment_date, plan_id, (price - credit)::DECIMAL(13, 2) AS amount,
       row_number() OVER (PARTITION BY customer_id ORDER BY payment_date) AS payment_order
FROM payments WHERE year(payment_date) = 2020 AND payment_date < coalesce(next_date, 'infinity')
