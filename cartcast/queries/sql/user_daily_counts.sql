-- Events per user, day and behaviour.
SELECT user_id, event_date, behavior, count(*) AS cnt FROM history GROUP BY ALL
