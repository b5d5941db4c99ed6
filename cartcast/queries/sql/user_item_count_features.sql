-- Each candidate pair's profile and decayed counts.
SELECT user_id, item_id, COLUMNS('^n_(.*)')::BIGINT AS "ui_\1", COLUMNS('^r_(.*)') AS "ui_\1",
       COLUMNS('^d_(.*)') AS "ui_d10_\1"
FROM profiles_with_decay
WHERE prefix = 'ui_'
