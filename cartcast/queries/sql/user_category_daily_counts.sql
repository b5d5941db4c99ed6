-- The daily history of the candidate user-categories.
SELECT user_id, category_id, event_date, behavior, count(*) AS cnt FROM user_category_history GROUP BY ALL
