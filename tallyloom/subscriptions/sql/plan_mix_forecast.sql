WITH RECURSIVE months AS (
    SELECT *, last_day(unnest(generate_series(date_trunc('month', start_date),
                                              TIMESTAMP '2020-12-01',
                                              INTERVAL 1 MONTH))) AS month_end
    FROM $daily_plans
), states AS (
    SELECT plan_id, lead(plan_id) OVER (PARTITION BY customer_id ORDER BY month_end) AS target
    FROM months WHERE month_end < coalesce(next_date, 'infinity')
), shares AS (
    SELECT plan_id, target, count(*) / sum(count(*)) OVER (PARTITION BY plan_id) AS share
    FROM states WHERE target IS NOT NULL GROUP BY plan_id, target
    UNION ALL
    SELECT plan_id, plan_id, 1 FROM states GROUP BY plan_id HAVING count(target) = 0
), forecast AS (
    SELECT 0::BIGINT AS months_ahead, plan_id,
           (count(*) - count(target))::DOUBLE AS expected_customers
    FROM states GROUP BY plan_id
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_customers * share)
    FROM forecast JOIN shares USING (plan_id) WHERE months_ahead < 12 GROUP BY ALL
)
SELECT * FROM forecast WHERE months_ahead > 0
