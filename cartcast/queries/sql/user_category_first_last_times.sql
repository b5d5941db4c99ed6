-- First and last times of the candidate user-categories' behaviours.
SELECT user_id, category_id, behavior, min(ts) AS first_ts, max(ts) AS last_ts FROM user_category_history GROUP BY ALL
