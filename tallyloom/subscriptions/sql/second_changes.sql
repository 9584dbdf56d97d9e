-- The log rows that exactly one row of the same customer precedes.
SELECT * FROM $named_changes change
WHERE 1 = (SELECT count(*) FROM subscriptions earlier
           WHERE earlier.customer_id IS NOT DISTINCT FROM change.customer_id
             AND earlier.start_date < coalesce(change.start_date, 'infinity'))
