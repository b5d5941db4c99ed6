-- Logged and delivered events together.
SELECT *, false AS delivered FROM logged_events
UNION ALL BY NAME
SELECT user_id, item_id, category_id, behavior, ts, event_date, true AS delivered
FROM ingest_log_files
WHERE status = 'ok'
