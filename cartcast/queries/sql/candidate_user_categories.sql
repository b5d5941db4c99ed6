-- The catalogue categories that each user touched in the last five days.
SELECT DISTINCT user_id, category_id FROM category_history WHERE age <= 5
