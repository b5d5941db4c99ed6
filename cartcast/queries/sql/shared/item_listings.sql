-- How many catalogue rows each item has.
SELECT item_id, count(*) AS listings FROM item_catalog WHERE item_id IS NOT NULL GROUP BY ALL
