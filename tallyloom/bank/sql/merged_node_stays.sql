-- Within a run, a stay's position among all stays and among those on its node rise together.
WITH runs AS (
    SELECT *, position - row_number() OVER (PARTITION BY customer_id, region_id, node_id
                                            ORDER BY position) AS run
    FROM $ordered_stays
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY min(position)) AS stay_number,
       region_id, node_id, min(start_date) AS start_date, max(end_date) AS end_date,
       count(*) AS merged_rows
FROM runs GROUP BY customer_id, region_id, node_id, run
