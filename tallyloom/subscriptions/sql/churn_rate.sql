WITH counts AS (
    SELECT nullif(count(*), 0) AS churns, (FROM $subscriber_count) AS customers
    FROM $named_changes WHERE plan_name = 'churn'
)
SELECT churns AS customer_churn, customers AS total_customers,
       (2000 * churns + customers) // nullif(2 * customers, 0) / 10 AS churn_rate
FROM counts
