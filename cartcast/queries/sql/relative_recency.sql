-- Each candidate's recencies minus its user's own.
SELECT user_id, item_id, category_id,
       least(ui_view_hours, ui_fav_hours, ui_cart_hours, ui_buy_hours) AS ui_any_hours,
       least(uc_view_hours, uc_fav_hours, uc_cart_hours, uc_buy_hours) AS uc_any_hours,
       ui_view_hours - u_view_hours AS ui_view_hours_rel, ui_fav_hours - u_fav_hours AS ui_fav_hours_rel,
       ui_cart_hours - u_cart_hours AS ui_cart_hours_rel, ui_buy_hours - u_buy_hours AS ui_buy_hours_rel,
       ui_any_hours - u_any_hours AS ui_any_hours_rel,
       uc_view_hours - u_view_hours AS uc_view_hours_rel, uc_fav_hours - u_fav_hours AS uc_fav_hours_rel,
       uc_cart_hours - u_cart_hours AS uc_cart_hours_rel, uc_buy_hours - u_buy_hours AS uc_buy_hours_rel,
       uc_any_hours - u_any_hours AS uc_any_hours_rel
FROM candidate_pairs
JOIN user_item_recency USING (user_id, item_id)
JOIN user_category_time_features USING (user_id, category_id)
JOIN user_recency USING (user_id)
