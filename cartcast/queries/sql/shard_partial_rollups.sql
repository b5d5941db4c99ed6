-- Each shard's daily rollups at five grains.
WITH scoped(grain, shard, user_id, item_id, category_id, event_date, behavior, weight, ts) AS (
    SELECT 'user', shard, user_id, NULL, NULL, event_date, behavior, 1, ts FROM history
    UNION ALL
    SELECT 'recent_pair', shard, user_id, item_id, NULL, event_date, behavior, 1, ts FROM history WHERE age <= 5
    UNION ALL
    SELECT 'category', shard, NULL, NULL, category_id, event_date, behavior, 1, ts FROM category_history
    UNION ALL
    SELECT 'user_category', shard, user_id, NULL, category_id, event_date, behavior, 1, ts FROM category_history
    UNION ALL
    SELECT 'user_item', shard, user_id, item_id, category_id, event_date, behavior, listings, ts FROM item_history
)
SELECT * EXCLUDE (weight, ts), sum(weight)::BIGINT AS cnt, min(ts) AS first_ts, max(ts) AS last_ts
FROM scoped
GROUP BY ALL
