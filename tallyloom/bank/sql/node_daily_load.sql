WITH stays AS (FROM $ordered_stays WHERE end_date > start_date), days AS (
    SELECT region_id, node_id, customer_id,
           unnest(range(start_date, least(end_date, (SELECT max(start_date) + 1 FROM stays)),
                        INTERVAL 1 DAY))::DATE AS load_date
    FROM stays
)
SELECT region_id, node_id, load_date, count(DISTINCT customer_id) AS customer_count
FROM days GROUP BY ALL
