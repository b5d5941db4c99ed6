-- The rows of the training export, apart from their place in its shuffle.
-- days: 2014-12-18
SELECT 'train_' || user_id || '_' || item_id AS row_id, category_id, list(value ORDER BY slot) AS features, label
FROM slot_values JOIN day_labels USING (as_of, user_id, item_id)
GROUP BY ALL
