WITH gaps AS (SELECT sum(gap_days) AS days, count(gap_days) AS pairs FROM $trial_annual_pairs)
SELECT sign(days) * ((20 * abs(days) + pairs) // nullif(2 * pairs, 0)) / 10 AS avg_day FROM gaps
