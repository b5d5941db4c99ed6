-- Each catalogue item's profile and decayed counts.
SELECT item_id, COLUMNS('^n_(.*)')::BIGINT AS "i_\1", COLUMNS('^r_(.*)') AS "i_\1", COLUMNS('^d_(.*)') AS "i_d10_\1"
FROM profiles_with_decay
WHERE prefix = 'i_'
