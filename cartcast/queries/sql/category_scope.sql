-- The events in catalogue categories.
SELECT user_id, item_id, behavior, category_id, ts, event_date FROM category_history
