SELECT *, join_date + 6 AS promo_end FROM members
