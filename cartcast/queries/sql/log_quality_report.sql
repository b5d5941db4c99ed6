-- Log rows per shard and status.
SELECT shard,
       CASE WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL THEN 'missing_id'
            WHEN behavior IS NULL OR behavior NOT BETWEEN 1 AND 4 THEN 'bad_behavior'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN ts >= TIMESTAMP '2014-12-19' THEN 'after_cutoff'
            ELSE 'ok' END AS status,
       count(*) AS row_count,
       count(*) - count(DISTINCT (user_id, item_id, behavior, user_geohash, category_id, event_time)) AS repeated_rows,
       count(DISTINCT user_id) AS user_count,
       count(nullif(user_geohash, '')) AS with_geohash
FROM checked_log
GROUP BY 1, 2
