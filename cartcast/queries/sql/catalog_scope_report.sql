-- How much of each day's log the catalogue covers.
SELECT event_date, behavior, count(*) AS all_events, count(*) FILTER (in_category) AS category_events,
       count(listings) FILTER (in_category) AS item_events,
       coalesce(sum(listings) FILTER (in_category), 0)::BIGINT AS weighted_item_events
FROM (SELECT *, category_id IN (SELECT category_id FROM item_catalog) AS in_category FROM logged_events)
LEFT JOIN item_listings USING (item_id)
GROUP BY ALL
