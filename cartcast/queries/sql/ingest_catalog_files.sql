-- Each distinct delivered catalogue line with its status and, if that is ok, its listing.
WITH split AS (
    SELECT DISTINCT file_name, line_no, string_split(regexp_replace(line_text, '\r$', ''), chr(9)) AS f
    FROM catalog_lines
),
typed AS (
    SELECT *,
           if(regexp_full_match(f[1], '[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS item_id,
           nullif(f[2], '') AS item_geohash,
           if(regexp_full_match(f[3], '[0-9]+'), try_cast(f[3] AS BIGINT), NULL) AS category_id,
           CASE WHEN f IS NULL OR len(f) <> 3 THEN 'bad_fields'
                WHEN item_id IS NULL OR category_id IS NULL THEN 'bad_id'
                ELSE 'ok' END AS status
    FROM split
)
SELECT file_name, line_no, status,
       CASE WHEN status = 'ok' THEN COLUMNS('^(item_id|item_geohash|category_id)$') END AS "\1"
FROM typed
