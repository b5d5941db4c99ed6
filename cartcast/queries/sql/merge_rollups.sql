-- The shards' rollups added up.
SELECT grain, user_id, item_id, category_id, event_date, behavior,
       sum(cnt)::BIGINT AS cnt, min(first_ts) AS first_ts, max(last_ts) AS last_ts
FROM shard_partial_rollups
GROUP BY ALL
