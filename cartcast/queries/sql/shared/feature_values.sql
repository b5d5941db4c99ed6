-- One row per feature that has a value and per user, item, category or combination of them that it describes.
WITH everything AS (
    SELECT as_of, user_id, item_id, category_id, prefix || name[3:] AS feature, value
    FROM profiles UNPIVOT (value FOR name IN (COLUMNS('^[nr]_')))
    UNION ALL BY NAME
    SELECT * FROM day_pair_recency UNPIVOT (value FOR feature IN (COLUMNS('^ui_')))
    UNION ALL BY NAME
    SELECT * FROM day_ranks UNPIVOT (value FOR feature IN (COLUMNS('^ui_')))
    UNION ALL BY NAME
    SELECT * FROM day_user_category_times UNPIVOT (value FOR feature IN (COLUMNS('^uc_')))
)
SELECT as_of, user_id, item_id, category_id, feature, value FROM everything
