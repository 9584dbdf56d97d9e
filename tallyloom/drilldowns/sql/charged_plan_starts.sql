SELECT * EXCLUDE (plan_name) FROM $named_changes WHERE price > 0
