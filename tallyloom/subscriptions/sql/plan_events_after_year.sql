SELECT plan_id, plan_name, count(customer_id) AS count_of_events
FROM $named_changes WHERE start_date >= DATE '2021-01-01' GROUP BY ALL
ORDER BY count_of_events
