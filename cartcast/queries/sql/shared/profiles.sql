-- The 19 profile values, sums (n_) and ratios (r_), under every prefix that has some.
-- Decayed weights are whole multiples of 1/27720, so that their sums are exact.
WITH weighted(as_of, prefix, user_id, item_id, category_id, behavior, amount, unit) AS (
    SELECT as_of, 'u_', user_id, NULL, NULL, behavior, 1, 1 FROM history WHERE age >= 2
    UNION ALL
    SELECT as_of, 'i_', NULL, item_id, NULL, behavior, listings, 1 FROM item_history
    UNION ALL
    SELECT as_of, 'ui_', user_id, item_id, NULL, behavior, listings, 1 FROM pair_history
    UNION ALL
    SELECT as_of, 'c_', NULL, NULL, category_id, behavior, 1, 1 FROM category_history
    UNION ALL
    SELECT as_of, 'uc_', user_id, NULL, category_id, behavior, 1, 1 FROM user_category_history
    UNION ALL
    SELECT as_of, 'i_d10_', NULL, item_id, NULL, behavior, listings * 27720 // (1 + age), 27720
    FROM item_history WHERE age <= 10
    UNION ALL
    SELECT as_of, 'ui_d10_', user_id, item_id, NULL, behavior, listings * 27720 // (1 + age), 27720
    FROM pair_history WHERE age <= 10
    UNION ALL
    SELECT as_of, 'uc_d10_', user_id, NULL, category_id, behavior, 27720 // (1 + age), 27720
    FROM user_category_history WHERE age <= 10
    UNION ALL
    SELECT as_of, 'u_d' || h || '_', user_id, NULL, NULL, behavior, if(age <= h, 27720 // (1 + age), 0), 27720
    FROM history, range(1, 11) AS horizons(h) WHERE age <= 10
    UNION ALL
    SELECT as_of, 'c_d' || h || '_', NULL, NULL, category_id, behavior, if(age <= h, 27720 // (1 + age), 0), 27720
    FROM category_history, range(1, 11) AS horizons(h) WHERE age <= 10
),
summed AS (
    SELECT as_of, prefix, user_id, item_id, category_id, unit,
           sum(if(behavior = 1, amount, 0))::DOUBLE AS v, sum(if(behavior = 2, amount, 0))::DOUBLE AS f,
           sum(if(behavior = 3, amount, 0))::DOUBLE AS c, sum(if(behavior = 4, amount, 0))::DOUBLE AS b,
           sum(amount)::DOUBLE AS t
    FROM weighted GROUP BY ALL
)
SELECT as_of, prefix, user_id, item_id, category_id,
       v / unit AS n_view, f / unit AS n_fav, c / unit AS n_cart, b / unit AS n_buy,
       (v + f) / unit AS n_view_fav, (v + c) / unit AS n_view_cart, (v + b) / unit AS n_view_buy,
       (f + c) / unit AS n_fav_cart, (f + b) / unit AS n_fav_buy, (c + b) / unit AS n_cart_buy, t / unit AS n_total,
       CASE WHEN v > 0 THEN b / v WHEN b > 0 THEN 1 WHEN unit > 1 THEN 0 END AS r_conv1,
       CASE WHEN v > 0 THEN (f + c) / v WHEN f + c > 0 THEN 1 WHEN unit > 1 THEN 0 END AS r_conv2,
       CASE WHEN f + c > 0 THEN b / (f + c) WHEN b > 0 THEN 1 WHEN unit > 1 THEN 0 END AS r_conv3,
       v / greatest(t, 1) AS r_view_share, f / greatest(t, 1) AS r_fav_share, c / greatest(t, 1) AS r_cart_share,
       (f + c) / greatest(t, 1) AS r_fav_cart_share, b / greatest(t, 1) AS r_buy_share
FROM summed
