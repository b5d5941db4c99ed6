-- Each candidate pair's counts over five days under the steeper decay.
SELECT user_id, item_id,
       sum(if(behavior = 1, amount, 0)) / 3465 AS ui_d5_k2_view,
       sum(if(behavior = 2, amount, 0)) / 3465 AS ui_d5_k2_fav,
       sum(if(behavior = 3, amount, 0)) / 3465 AS ui_d5_k2_cart,
       sum(if(behavior = 4, amount, 0)) / 3465 AS ui_d5_k2_buy,
       sum(amount) / 3465 AS ui_d5_k2_total
FROM (SELECT *, listings * 3465 // (1 + 2 * age) AS amount FROM pair_history WHERE age <= 5)
GROUP BY ALL
