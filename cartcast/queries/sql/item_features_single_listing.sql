-- Item features with the number of listings divided out.
SELECT item_id, (COLUMNS('^n_(.*)') / listings)::BIGINT AS "i_\1", COLUMNS('^r_(.*)') AS "i_\1",
       round(COLUMNS('^d_(.*)') * 27720) / listings / 27720 AS "i_d10_\1"
FROM profiles_with_decay JOIN item_listings USING (item_id)
WHERE prefix = 'i_'
