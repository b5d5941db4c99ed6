-- Each candidate's user's last place against every place of its item.
WITH seen AS (
    SELECT user_id, first(user_geohash ORDER BY ts DESC, user_geohash) AS user_geohash
    FROM history WHERE regexp_full_match(user_geohash, '[a-z0-9]{7}') GROUP BY user_id
),
offered AS (
    SELECT item_id, item_geohash, n FROM item_catalog, range(8) AS lengths(n)
    WHERE regexp_full_match(item_geohash, '[a-z0-9]{7}')
)
SELECT user_id, item_id, user_geohash, count(DISTINCT item_geohash) AS place_count,
       (max(n) FILTER (left(user_geohash, n) = left(item_geohash, n)))::INT AS shared_length
FROM candidate_pairs LEFT JOIN seen USING (user_id) LEFT JOIN offered USING (item_id)
GROUP BY ALL
