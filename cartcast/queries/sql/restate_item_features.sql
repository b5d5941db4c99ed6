-- The features, over logged and delivered events, of the items that gained a delivered one.
-- with deliveries
WITH affected AS (
    SELECT item_id, (sum(listings) FILTER (NOT delivered))::BIGINT AS old_total
    FROM item_history
    GROUP BY item_id
    HAVING bool_or(delivered)
)
SELECT * FROM affected JOIN item_features USING (item_id)
