WITH payments AS (
    SELECT plan_id, start_date, (coalesce(amount, 0) * 100)::BIGINT AS cents, count(*) AS copies,
           (start_date + to_months(if(plan_name = 'pro annual', 12, 1)))::DATE - start_date AS term
    FROM $payment_schedule GROUP BY ALL
), days AS (
    SELECT *, unnest(range(term))::INT AS age FROM payments
), months AS (
    SELECT plan_id, start_date, cents, copies, term,
           min(age) = 0 AS is_first, max(age) + 1 AS covered,
           date_trunc('month', start_date + age)::DATE AS month_start
    FROM days GROUP BY ALL
), schedule AS (
    SELECT *, sign(cents) * ((2 * abs(cents) * covered + term) // (2 * term)) AS to_date,
           to_date - lag(to_date, 1, 0)
               OVER (PARTITION BY plan_id, start_date, cents ORDER BY month_start) AS earned_cents
    FROM months
), totals AS (
    SELECT month_start, plan_id,
           (sum(if(is_first, cents * copies, 0))::DECIMAL(30) * 0.01)::DECIMAL(38, 2) AS billed,
           (sum(earned_cents * copies)::DECIMAL(30) * 0.01)::DECIMAL(38, 2) AS earned
    FROM schedule GROUP BY ALL
)
SELECT *, sum(billed - earned) OVER (PARTITION BY plan_id ORDER BY month_start) AS deferred
FROM totals
