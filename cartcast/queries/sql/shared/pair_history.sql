-- All kept events of the candidate pairs.
SELECT * FROM item_history SEMI JOIN day_candidates USING (as_of, user_id, item_id)
