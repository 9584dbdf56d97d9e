-- An absence is all that lies between two paid spells. Its first churn is the one that is won back.
WITH spells AS (
    SELECT *, count(*) FILTER (plan_id IN (1, 2, 3))
                  OVER (PARTITION BY customer_id ORDER BY start_date) AS paid_spells
    FROM $daily_plans WHERE plan_id IS DISTINCT FROM previous_plan
), churned AS (
    SELECT churn.start_date, churn.previous_plan,
           if(churn.start_date = min(churn.start_date) OVER absence,
              back.start_date - churn.start_date, NULL) AS days_away
    FROM spells churn LEFT JOIN (FROM spells WHERE plan_id IN (1, 2, 3)) back
        ON back.customer_id = churn.customer_id AND back.paid_spells = churn.paid_spells + 1
    WHERE churn.plan_name = 'churn'
    WINDOW absence AS (PARTITION BY churn.customer_id, churn.paid_spells)
)
SELECT date_trunc('month', start_date)::DATE AS churn_month, previous_plan AS left_plan_id,
       count(*) AS churns, count(days_away) AS won_back, avg(days_away) AS avg_days_away
FROM churned GROUP BY ALL
