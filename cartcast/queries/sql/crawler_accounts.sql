-- Accounts with many views and nothing else.
WITH suspects AS (
    SELECT user_id, count(*) AS view_count, count(DISTINCT item_id) AS item_count, count(DISTINCT ts) AS active_hours
    FROM history
    GROUP BY user_id
    HAVING bool_and(behavior = 1) AND count(*) >= 50
),
active AS (
    SELECT user_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS DISTINCT FROM ts - INTERVAL 1 HOUR AS starts
    FROM (SELECT DISTINCT user_id, ts FROM history)
),
runs AS (
    SELECT user_id, date_diff('hour', max(ts) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts), ts) + 1 AS run
    FROM active
)
SELECT *, (SELECT max(run) FROM runs r WHERE r.user_id = s.user_id) AS longest_run,
       (SELECT count(*) FROM candidate_pairs c WHERE c.user_id = s.user_id) AS candidates
FROM suspects s
