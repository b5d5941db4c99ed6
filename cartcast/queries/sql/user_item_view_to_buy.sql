-- The candidate pairs whose first buy does not precede their first view.
SELECT user_id, item_id,
       date_diff('hour', min(ts) FILTER (behavior = 1), min(ts) FILTER (behavior = 4))::DOUBLE AS ui_view_to_buy_hours,
       (sum(listings) FILTER (behavior = 1))::BIGINT AS ui_converter_views
FROM pair_history
GROUP BY user_id, item_id
HAVING ui_view_to_buy_hours >= 0
