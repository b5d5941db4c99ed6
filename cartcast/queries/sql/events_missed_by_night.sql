-- The delivered events dated before the prediction day, by pair, beside the selection from the log alone.
WITH late AS (
    SELECT user_id, item_id, count(*) AS gained, 0::BIGINT AS lost, max(event_date) AS last_date,
           bool_or(event_date >= as_of - 5) AS is_recent
    FROM known_events JOIN prediction_days ON event_date < as_of
    WHERE delivered
    GROUP BY user_id, item_id
)
SELECT *, (user_id, item_id) IN (SELECT user_id, item_id FROM select_pairs_cascade) AS was_selected FROM late
