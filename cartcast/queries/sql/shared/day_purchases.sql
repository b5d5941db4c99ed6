-- The pairs bought on the prediction day whose item is in the catalogue.
SELECT DISTINCT user_id, item_id
FROM logged_events JOIN prediction_days ON event_date = as_of
WHERE behavior = 4 AND item_id IN (SELECT item_id FROM item_catalog)
