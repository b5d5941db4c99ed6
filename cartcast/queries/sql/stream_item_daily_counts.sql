-- Daily counts of catalogue items on any date.
SELECT item_id, event_date, behavior, sum(listings)::BIGINT AS cnt
FROM logged_events JOIN item_listings USING (item_id)
WHERE category_id IN (SELECT category_id FROM item_catalog)
GROUP BY ALL
