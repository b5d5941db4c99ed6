-- Events per catalogue category, day and behaviour.
SELECT category_id, event_date, behavior, count(*) AS cnt FROM category_history GROUP BY ALL
