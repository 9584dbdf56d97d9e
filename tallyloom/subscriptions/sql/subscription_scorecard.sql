WITH months AS (
    SELECT month_start, count(*) FILTER (pays) AS paying_customers, sum(now) AS recurring_revenue,
           count(*) FILTER (paid) AS opening, count(*) FILTER (paid AND NOT pays) AS lost,
           (100 * sum(was))::HUGEINT AS opening_cents,
           (100 * sum(if(was = 0, 0, now)))::HUGEINT AS kept_cents
    FROM $monthly_values GROUP BY ALL
)
SELECT month_start, paying_customers, recurring_revenue,
       recurring_revenue::DOUBLE / nullif(paying_customers, 0) AS revenue_per_customer,
       (2000 * lost + opening) // nullif(2 * opening, 0) / 10 AS customer_churn_rate,
       (2000 * kept_cents + opening_cents) // nullif(2 * opening_cents, 0) / 10
           AS net_revenue_retention
FROM months
