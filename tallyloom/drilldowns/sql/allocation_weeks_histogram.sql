SELECT CASE WHEN days < 0 THEN 0 WHEN days >= 112 THEN 17 ELSE days // 7 + 1 END AS week,
       count(*) AS allocations
FROM $closed_stays GROUP BY ALL
