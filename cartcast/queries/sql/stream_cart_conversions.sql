-- Each cart hour joined to the buys within a day of it.
SELECT c.user_id, c.item_id, c.ts AS cart_ts, min(b.ts) AS buy_ts,
       date_diff('hour', c.ts, min(b.ts))::INT AS hours_to_buy
FROM (SELECT DISTINCT user_id, item_id, ts FROM logged_events WHERE behavior = 3) c
LEFT JOIN (SELECT DISTINCT user_id, item_id, ts FROM logged_events WHERE behavior = 4) b
  ON b.user_id = c.user_id AND b.item_id = c.item_id AND b.ts BETWEEN c.ts AND c.ts + INTERVAL 24 HOUR
GROUP BY c.user_id, c.item_id, c.ts
