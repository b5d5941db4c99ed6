-- Each prediction day's candidate pairs.
SELECT as_of, user_id, item_id, min(category_id) AS category_id FROM item_history WHERE age <= 5 GROUP BY ALL
