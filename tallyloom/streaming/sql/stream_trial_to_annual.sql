SELECT * FROM $trial_annual_pairs WHERE gap_days IS NOT NULL
