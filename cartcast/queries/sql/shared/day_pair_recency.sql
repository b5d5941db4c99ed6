-- Hours since each candidate pair's last events.
SELECT as_of, user_id, item_id,
       min(hours) FILTER (behavior = 1) AS ui_view_hours, min(hours) FILTER (behavior = 2) AS ui_fav_hours,
       min(hours) FILTER (behavior = 3) AS ui_cart_hours, min(hours) FILTER (behavior = 4) AS ui_buy_hours
FROM (SELECT *, date_diff('hour', ts, as_of::TIMESTAMP)::DOUBLE AS hours FROM pair_history)
GROUP BY ALL
