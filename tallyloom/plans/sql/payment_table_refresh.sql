WITH early AS (FROM subscriptions WHERE start_date < DATE '2020-12-01'),
     earlier AS (WITH subscriptions AS (FROM early) FROM $payment_schedule),
     later AS (FROM $payment_schedule),
     fates AS (
         SELECT *, 'kept' AS fate FROM (FROM earlier INTERSECT ALL FROM later)
         UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT ALL FROM later)
         UNION ALL SELECT *, 'added' FROM (FROM later EXCEPT ALL FROM earlier)
     )
SELECT customer_id, count(*) FILTER (fate = 'kept') AS rows_kept,
       count(*) FILTER (fate = 'removed') AS rows_removed,
       count(*) FILTER (fate = 'added') AS rows_added,
       coalesce(sum(amount) FILTER (fate <> 'removed'), 0) AS total_amount
FROM fates GROUP BY ALL
