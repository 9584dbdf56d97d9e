SELECT sign(sum(days)) * ((20 * abs(sum(days)) + count(days)) // nullif(2 * count(days), 0)) / 10
           AS avg_days
FROM $closed_stays
