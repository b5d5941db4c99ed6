-- The funnel, stage by stage, each joined back to the events.
WITH first_views AS (
    SELECT category_id, user_id, item_id, min(ts) AS viewed_at FROM category_history WHERE behavior = 1 GROUP BY ALL
),
first_saves AS (
    SELECT category_id, user_id, item_id, min(ts) AS saved_at
    FROM category_history JOIN first_views USING (category_id, user_id, item_id)
    WHERE behavior IN (2, 3) AND ts >= viewed_at GROUP BY ALL
),
first_buys AS (
    SELECT category_id, user_id, item_id, min(ts) AS bought_at
    FROM category_history JOIN first_saves USING (category_id, user_id, item_id)
    WHERE behavior = 4 AND ts >= saved_at GROUP BY ALL
)
SELECT category_id, count(*) AS viewed, count(saved_at) AS saved, count(bought_at) AS bought,
       median(date_diff('hour', viewed_at, bought_at)::DOUBLE) AS median_hours
FROM first_views
LEFT JOIN first_saves USING (category_id, user_id, item_id)
LEFT JOIN first_buys USING (category_id, user_id, item_id)
GROUP BY ALL
