-- Two consecutive days' candidates side by side.
-- days: 2014-12-19 2014-12-20
SELECT user_id, item_id,
       min(category_id) FILTER (as_of = DATE '2014-12-19') AS old_category_id,
       min(category_id) FILTER (as_of = DATE '2014-12-20') AS new_category_id,
       CASE WHEN old_category_id = new_category_id THEN 'kept'
            WHEN old_category_id <> new_category_id THEN 'recategorized'
            WHEN old_category_id IS NULL THEN 'added'
            ELSE 'expired' END AS outcome
FROM day_candidates
GROUP BY user_id, item_id
