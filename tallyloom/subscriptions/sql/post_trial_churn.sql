WITH counts AS (
    SELECT nullif(count(*), 0) AS churns, (FROM $subscriber_count) AS customers
    FROM $second_changes WHERE plan_name = 'churn'
)
SELECT churns AS churn_customer, customers AS total_customer,
       ((200 * churns + customers) // nullif(2 * customers, 0))::DOUBLE AS churn_rate
FROM counts
