-- Views before the first buy of each candidate user-category that converted.
WITH converted AS (
    SELECT user_id, category_id, min(ts) FILTER (behavior = 4) AS first_buy_ts
    FROM user_category_history
    GROUP BY user_id, category_id
    HAVING first_buy_ts >= min(ts) FILTER (behavior = 1)
)
SELECT user_id, category_id, first_buy_ts, count(*) FILTER (ts < first_buy_ts) AS views_before,
       count(DISTINCT item_id) FILTER (ts < first_buy_ts) AS items_before
FROM converted JOIN user_category_history USING (user_id, category_id)
WHERE behavior = 1
GROUP BY ALL
