WITH RECURSIVE due AS (
    SELECT plan_id, price, start_date AS renewal_date
    FROM $daily_plans
    WHERE plan_id IN (1, 2, 3) AND year(start_date) <= 2020
      AND coalesce(year(next_date), 2021) > 2020
    UNION ALL
    SELECT plan_id, price, (renewal_date + to_months(if(plan_id = 3, 12, 1)))::DATE
    FROM due WHERE year(renewal_date) <= 2021
)
SELECT renewal_date, plan_id, count(*) AS customer_count, sum(price) AS expected_amount
FROM due WHERE year(renewal_date) = 2021 GROUP BY ALL
