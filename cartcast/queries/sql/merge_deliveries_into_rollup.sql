-- The daily rollup of logged and delivered events together.
SELECT user_id, item_id, category_id, event_date, behavior, count(*) AS cnt, min(ts) AS first_ts, max(ts) AS last_ts,
       CASE WHEN bool_and(delivered) THEN 'inserted' WHEN bool_or(delivered) THEN 'updated' ELSE 'kept' END AS outcome
FROM known_events
GROUP BY user_id, item_id, category_id, event_date, behavior
