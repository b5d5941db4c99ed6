-- Every grain's totals over all logged and delivered events that are older than the ten days of the ring.
-- days: 2014-12-26
-- with deliveries
SELECT CASE grouping(user_id, item_id, category_id)
           WHEN 0 THEN 'user_item' WHEN 2 THEN 'user_category' WHEN 3 THEN 'user' WHEN 4 THEN 'item' ELSE 'category'
       END AS grain,
       user_id, item_id, category_id, behavior, count(*) AS cnt, min(ts) AS first_ts, max(ts) AS last_ts
FROM history
WHERE age > 10
GROUP BY behavior, GROUPING SETS (
    (user_id), (item_id, category_id), (user_id, item_id, category_id), (category_id), (user_id, category_id)
)
