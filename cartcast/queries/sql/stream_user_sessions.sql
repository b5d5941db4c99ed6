-- Sessions as runs of consecutive active hours.
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) FILTER (behavior = 1) AS view_count, count(*) FILTER (behavior = 2) AS fav_count,
       count(*) FILTER (behavior = 3) AS cart_count, count(*) FILTER (behavior = 4) AS buy_count
FROM (SELECT *, ts - to_hours(dense_rank() OVER (PARTITION BY user_id ORDER BY ts)) AS run FROM logged_events)
GROUP BY user_id, run
