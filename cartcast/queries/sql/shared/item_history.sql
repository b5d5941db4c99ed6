-- The events on catalogue items in catalogue categories.
SELECT * FROM category_history JOIN item_listings USING (item_id)
