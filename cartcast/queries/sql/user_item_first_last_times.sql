-- First and last times of the candidate pairs' behaviours.
SELECT user_id, item_id, category_id, behavior, min(ts) AS first_ts, max(ts) AS last_ts FROM pair_history GROUP BY ALL
