-- Each user's decayed profile per horizon.
SELECT user_id, regexp_extract(prefix, '[0-9]+')::INT AS horizon, COLUMNS('^[nr]_(.*)') AS "u_d_\1"
FROM profiles
WHERE starts_with(prefix, 'u_d')
