WITH stays AS (
    SELECT *, nullif(end_date, DATE '9999-12-31') - start_date AS days FROM $merged_node_stays
)
SELECT region_id, region_name, count(DISTINCT node_id) AS node_count,
       count(DISTINCT customer_id) AS customer_count, count(days) AS closed_stays,
       avg(days) AS avg_days, quantile_cont(days, 0.5) AS median,
       quantile_cont(days, 0.8) AS percentile_80, quantile_cont(days, 0.95) AS percentile_95
FROM stays JOIN regions USING (region_id) GROUP BY ALL
