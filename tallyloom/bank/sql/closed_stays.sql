-- The allocations that have ended, with their length; that is null if the start is missing.
SELECT region_id, date_diff('day', start_date, end_date) AS days
FROM customer_nodes WHERE end_date <> DATE '9999-12-31'
