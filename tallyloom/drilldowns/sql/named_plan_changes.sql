SELECT * EXCLUDE (price) FROM $named_changes
