WITH compared AS (
    SELECT *, start_date - max(end_date) OVER earlier AS gap
    FROM $ordered_stays
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY position
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT customer_id, count(*) FILTER (gap > 0) AS gap_count,
       sum(greatest(gap, 0))::BIGINT AS gap_days,
       count(*) FILTER (gap < 0) AS overlap_count,
       count(*) FILTER (end_date = DATE '9999-12-31') AS open_stays
FROM compared GROUP BY customer_id HAVING bool_or(gap <> 0)
