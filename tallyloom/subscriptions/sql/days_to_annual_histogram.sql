WITH binned AS (
    SELECT CASE WHEN gap_days < 1 THEN 0 WHEN gap_days >= 360 THEN 13
                ELSE (gap_days + 29) // 30 END AS bin
    FROM $trial_annual_pairs
)
SELECT coalesce(format('{}-{}days', 30 * bin - 29, 30 * bin), '-days') AS day_range,
       count(bin) AS customer_count
FROM binned GROUP BY ALL
