WITH grains AS (
    SELECT *, unnest(['month', 'year']) AS grain FROM $monthly_plans
), ends AS (
    SELECT grain, date_trunc(grain, month_start)::DATE AS period_start, customer_id,
           arg_max(plan_id, month_start) IN (1, 2, 3) AS pays
    FROM grains GROUP BY ALL
), compared AS (
    SELECT *,
           lag(pays, 1, false) OVER (PARTITION BY grain, customer_id ORDER BY period_start) AS paid
    FROM ends
), periods AS (
    SELECT grain, period_start, count(*) FILTER (pays) AS paying_customers,
           count(*) FILTER (pays AND NOT paid) AS gained,
           count(*) FILTER (paid AND NOT pays) AS lost,
           count(*) FILTER (paid) AS opening
    FROM compared GROUP BY ALL
)
SELECT * EXCLUDE (opening),
       sign(gained - lost) * ((2000 * abs(gained - lost) + opening) // nullif(2 * opening, 0)) / 10
           AS growth_rate
FROM periods
