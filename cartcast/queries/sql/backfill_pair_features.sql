-- Candidates and pair features of seven prediction days.
-- days: 2014-12-13 2014-12-14 2014-12-15 2014-12-16 2014-12-17 2014-12-18 2014-12-19
SELECT as_of, user_id, item_id, c.category_id, COLUMNS('^n_(.*)')::BIGINT AS "ui_\1", COLUMNS('^r_(.*)') AS "ui_\1",
       COLUMNS('^d_(.*)') AS "ui_d10_\1", COLUMNS('^ui_')
FROM day_candidates c
JOIN profiles_with_decay USING (as_of, user_id, item_id)
JOIN day_pair_recency USING (as_of, user_id, item_id)
JOIN day_ranks USING (as_of, user_id, item_id)
