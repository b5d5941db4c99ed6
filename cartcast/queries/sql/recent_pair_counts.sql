-- The last five days' counts of every pair.
SELECT user_id, item_id, event_date, behavior, count(*) AS cnt FROM history WHERE age <= 5 GROUP BY ALL
