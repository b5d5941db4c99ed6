-- The events on catalogue items, with their number of listings.
SELECT user_id, item_id, behavior, category_id, ts, event_date, listings FROM item_history
