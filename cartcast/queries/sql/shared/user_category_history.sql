-- All events of the candidate user-categories.
SELECT *
FROM category_history
SEMI JOIN (SELECT * FROM category_history WHERE age <= 5) USING (as_of, user_id, category_id)
