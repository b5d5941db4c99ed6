-- The last time of each behaviour of every user.
SELECT user_id, behavior, max(ts) AS last_ts FROM history GROUP BY ALL
