-- The catalogue after the delivered update.
WITH delivered AS (SELECT item_id, item_geohash, category_id FROM ingest_catalog_files WHERE status = 'ok')
SELECT item_id, item_geohash, category_id, 'kept' AS origin FROM item_catalog ANTI JOIN delivered USING (item_id)
UNION ALL
SELECT *, 'replaced' FROM delivered SEMI JOIN item_catalog USING (item_id)
UNION ALL
SELECT *, 'added' FROM delivered ANTI JOIN item_catalog USING (item_id)
