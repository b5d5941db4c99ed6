-- Each candidate's ids and manifest features, on which shards have no bearing.
SELECT user_id, item_id, category_id, list(value ORDER BY slot) AS features FROM slot_values GROUP BY ALL
