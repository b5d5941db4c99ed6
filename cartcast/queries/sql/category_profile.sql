-- Each catalogue category's profile.
SELECT category_id, COLUMNS('^n_(.*)')::BIGINT AS "c_\1", COLUMNS('^r_(.*)') AS "c_\1" FROM profiles WHERE prefix = 'c_'
