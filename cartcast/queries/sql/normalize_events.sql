-- The valid log rows as typed events.
SELECT user_id, item_id, behavior, category_id, ts, event_date FROM logged_events
