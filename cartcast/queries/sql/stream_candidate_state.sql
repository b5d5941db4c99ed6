-- The candidates with their counts and recencies.
SELECT user_id, item_id, category_id, ui_view, ui_fav, ui_cart, ui_buy, ui_d10_total, COLUMNS('_hours$')
FROM candidate_pairs
JOIN user_item_count_features USING (user_id, item_id)
JOIN user_item_recency USING (user_id, item_id)
