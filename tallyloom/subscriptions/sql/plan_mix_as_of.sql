WITH latest AS (
    FROM $named_changes WHERE start_date <= DATE '2020-12-31'
    QUALIFY start_date = max(start_date) OVER (PARTITION BY customer_id)
), mix AS (
    SELECT plan_name, count(customer_id) AS customer_num,
           sum(count(customer_id)) OVER () AS customers
    FROM latest GROUP BY plan_name
)
SELECT plan_name, customer_num,
       (2000 * customer_num + customers) // nullif(2 * customers, 0) / 10 AS percentage
FROM mix ORDER BY customer_num DESC
