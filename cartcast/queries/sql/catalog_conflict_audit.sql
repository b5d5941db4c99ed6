-- Each catalogue item's listings set against its events.
WITH listed AS (
    SELECT item_id, count(*) AS listings, count(DISTINCT category_id) AS catalog_categories
    FROM item_catalog WHERE item_id IS NOT NULL GROUP BY ALL
),
flagged AS (
    SELECT item_id, category_id,
           EXISTS (SELECT 1 FROM item_catalog c WHERE c.category_id = h.category_id) AS kept,
           EXISTS (SELECT 1 FROM item_catalog c WHERE c.category_id = h.category_id AND c.item_id = h.item_id) AS own
    FROM history h
)
SELECT item_id, listings, catalog_categories, count(DISTINCT category_id) AS log_categories,
       count(*) FILTER (kept) AS kept_events, count(*) FILTER (NOT kept) AS lost_events,
       count(*) FILTER (NOT own) AS mismatched_events, kept_events * (listings - 1) AS extra_count
FROM listed LEFT JOIN flagged USING (item_id)
GROUP BY item_id, listings, catalog_categories
