-- The events in catalogue categories.
SELECT * FROM history WHERE category_id IN (SELECT category_id FROM item_catalog)
