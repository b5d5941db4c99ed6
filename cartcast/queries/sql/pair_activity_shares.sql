-- Each pair's decayed activity over its user's and its user-category's.
SELECT user_id, item_id, category_id,
       ui_d10_view / nullif(u_d_view, 0) AS ui_d10_view_of_user,
       ui_d10_fav / nullif(u_d_fav, 0) AS ui_d10_fav_of_user,
       ui_d10_cart / nullif(u_d_cart, 0) AS ui_d10_cart_of_user,
       ui_d10_buy / nullif(u_d_buy, 0) AS ui_d10_buy_of_user,
       ui_d10_total / nullif(u_d_total, 0) AS ui_d10_total_of_user,
       ui_d10_view / nullif(uc_d10_view, 0) AS ui_d10_view_of_user_category,
       ui_d10_fav / nullif(uc_d10_fav, 0) AS ui_d10_fav_of_user_category,
       ui_d10_cart / nullif(uc_d10_cart, 0) AS ui_d10_cart_of_user_category,
       ui_d10_buy / nullif(uc_d10_buy, 0) AS ui_d10_buy_of_user_category,
       ui_d10_total / nullif(uc_d10_total, 0) AS ui_d10_total_of_user_category
FROM candidate_pairs
JOIN user_item_count_features USING (user_id, item_id)
JOIN user_category_count_features USING (user_id, category_id)
JOIN user_decay_ladder USING (user_id)
WHERE horizon = 10
