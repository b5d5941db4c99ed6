-- Whether each candidate was bought on its prediction day.
SELECT as_of, user_id, item_id,
       (EXISTS (SELECT 1 FROM logged_events e
                WHERE e.behavior = 4 AND e.event_date = c.as_of AND e.user_id = c.user_id AND e.item_id = c.item_id)
       )::INT AS label
FROM day_candidates c
