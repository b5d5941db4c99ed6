-- For each prediction day, the events before it with their age in days.
SELECT d.as_of, e.*, d.as_of - e.event_date AS age
FROM known_events e
ANTI JOIN erased_users USING (user_id)
JOIN prediction_days d ON e.event_date < d.as_of AND (d.with_deliveries OR NOT e.delivered)
