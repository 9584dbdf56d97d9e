SELECT * EXCLUDE (price) FROM $named_changes
WHERE customer_id IN (1, 2, 11, 13, 15, 16, 18, 19)
ORDER BY customer_id, start_date NULLS LAST
