-- Each user's profile without the last day.
SELECT user_id, COLUMNS('^n_(.*)')::BIGINT AS "u_\1", COLUMNS('^r_(.*)') AS "u_\1" FROM profiles WHERE prefix = 'u_'
