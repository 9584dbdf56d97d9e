SELECT month_start,
       sum(if(was = 0, now, 0)) AS new_value,
       sum(if(was <> 0 AND now <> 0 AND now > was, now - was, 0)) AS expansion_value,
       sum(if(was <> 0 AND now <> 0 AND now < was, now - was, 0)) AS contraction_value,
       sum(if(now = 0, -was, 0)) AS lost_value,
       sum(now) AS closing_value
FROM $monthly_values GROUP BY ALL
