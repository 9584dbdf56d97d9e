WITH converted AS (
    SELECT plan_id, plan_name, count(plan_id) AS convert_customer,
           (FROM $subscriber_count) AS customers
    FROM $second_changes GROUP BY plan_id, plan_name
)
SELECT * EXCLUDE (customers),
       (2000 * convert_customer + customers) // nullif(2 * customers, 0) / 10 AS conversion_rate
FROM converted
