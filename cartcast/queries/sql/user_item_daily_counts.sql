-- The daily history of the candidate pairs.
SELECT user_id, item_id, category_id, event_date, behavior, sum(listings)::BIGINT AS cnt FROM pair_history GROUP BY ALL
