-- The other log rows, each with its first fault.
SELECT * EXCLUDE (ts),
       CASE WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL THEN 'missing_id'
            WHEN behavior IS NULL OR behavior NOT BETWEEN 1 AND 4 THEN 'bad_behavior'
            WHEN ts IS NULL THEN 'bad_time' END AS reason
FROM checked_log
WHERE reason IS NOT NULL
