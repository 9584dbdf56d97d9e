WITH log AS (FROM $daily_plans), entries AS (
    SELECT customer_id, min(start_date) AS entered, arg_min(plan_id, start_date) AS first_plan_id
    FROM log WHERE plan_id IN (1, 2, 3) GROUP BY ALL
), exits AS (
    SELECT *, (SELECT min(start_date) FROM log
               WHERE log.customer_id = entries.customer_id
                 AND plan_name = 'churn' AND start_date > entered) AS exited
    FROM entries
), tenures AS (
    SELECT first_plan_id,
           coalesce(exited, (SELECT max(start_date) FROM log)) - entered AS tenure_days,
           exited
    FROM exits
), risks AS (
    SELECT first_plan_id, tenure_days,
           (SELECT count(*) FROM tenures other
            WHERE other.first_plan_id = tenures.first_plan_id
              AND other.tenure_days >= tenures.tenure_days) AS at_risk,
           count(*) AS churned
    FROM tenures WHERE exited IS NOT NULL GROUP BY first_plan_id, tenure_days
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY first_plan_id ORDER BY tenure_days)
              AS survival
FROM risks
