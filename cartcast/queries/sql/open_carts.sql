-- Recent carts without a buy since.
WITH carts AS (
    SELECT user_id, item_id, max(ts) AS cart_ts FROM item_history WHERE behavior = 3 AND age <= 5 GROUP BY ALL
)
SELECT user_id, item_id, cart_ts, date_diff('hour', cart_ts, as_of::TIMESTAMP) AS open_hours,
       count(*) FILTER (behavior = 1 AND ts > cart_ts) AS views_since
FROM carts JOIN item_history USING (user_id, item_id)
GROUP BY user_id, item_id, cart_ts, as_of
HAVING NOT bool_or(behavior = 4 AND ts >= cart_ts)
