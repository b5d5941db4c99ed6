-- Each candidate's manifest features in slot order.
SELECT user_id, item_id, list(value ORDER BY slot) AS features, (count(*) - count(value))::INT AS missing
FROM slot_values
GROUP BY ALL
