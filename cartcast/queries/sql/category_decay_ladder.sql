-- Each catalogue category's decayed profile per horizon.
SELECT category_id, regexp_extract(prefix, '[0-9]+')::INT AS horizon, COLUMNS('^[nr]_(.*)') AS "c_d_\1"
FROM profiles
WHERE starts_with(prefix, 'c_d')
