-- Hours from each user's last events to the start of the day before the prediction day.
SELECT user_id,
       min(hours) FILTER (behavior = 1) AS u_view_hours, min(hours) FILTER (behavior = 2) AS u_fav_hours,
       min(hours) FILTER (behavior = 3) AS u_cart_hours, min(hours) FILTER (behavior = 4) AS u_buy_hours,
       min(hours) AS u_any_hours
FROM (SELECT *, date_diff('hour', ts, (as_of - 1)::TIMESTAMP)::DOUBLE AS hours FROM history)
GROUP BY ALL
