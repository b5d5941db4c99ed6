-- Each candidate user-category's profile and decayed counts.
SELECT user_id, category_id, COLUMNS('^n_(.*)')::BIGINT AS "uc_\1", COLUMNS('^r_(.*)') AS "uc_\1",
       COLUMNS('^d_(.*)') AS "uc_d10_\1"
FROM profiles_with_decay
WHERE prefix = 'uc_'
