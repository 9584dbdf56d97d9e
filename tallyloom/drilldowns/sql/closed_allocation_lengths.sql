SELECT * EXCLUDE (is_open), date_diff('day', start_date, end_date) AS days
FROM $flagged_allocations WHERE NOT is_open
