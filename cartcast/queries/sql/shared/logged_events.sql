-- The valid log rows, of any date.
SELECT user_id, item_id, category_id, behavior, ts, ts::DATE AS event_date, shard, user_geohash
FROM checked_log
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
  AND behavior BETWEEN 1 AND 4 AND ts IS NOT NULL
