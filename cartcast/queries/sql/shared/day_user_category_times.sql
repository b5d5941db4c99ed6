-- Recencies and first conversions of the candidate user-categories.
SELECT * EXCLUDE (to_buy, views), if(to_buy >= 0, to_buy, NULL) AS uc_view_to_buy_hours,
       if(to_buy >= 0, views, NULL) AS uc_converter_views
FROM (
    SELECT as_of, user_id, category_id,
           min(hours) FILTER (behavior = 1) AS uc_view_hours, min(hours) FILTER (behavior = 2) AS uc_fav_hours,
           min(hours) FILTER (behavior = 3) AS uc_cart_hours, min(hours) FILTER (behavior = 4) AS uc_buy_hours,
           max(hours) FILTER (behavior = 1) - max(hours) FILTER (behavior = 4) AS to_buy,
           count(*) FILTER (behavior = 1) AS views
    FROM (SELECT *, date_diff('hour', ts, as_of::TIMESTAMP)::DOUBLE AS hours FROM user_category_history)
    GROUP BY ALL
)
