SELECT *, DATE '2021-01-31' AS as_of, as_of - join_date AS member_days
FROM members WHERE join_date <= as_of
