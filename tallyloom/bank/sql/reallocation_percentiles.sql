SELECT region_name, quantile_cont(days, 0.5) AS median,
       quantile_cont(days, 0.8) AS percentile_80, quantile_cont(days, 0.95) AS percentile_95
FROM $closed_stays JOIN regions USING (region_id) GROUP BY ALL
