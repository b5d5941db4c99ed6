-- Sound tables hold every known event under its date, and every one older than ten days in each grain's totals.
-- with deliveries
WITH parts AS (
    SELECT if(delivered, 'delivered_rollup', 'logged_rollup') AS stored_table, event_date, NULL::INT AS behavior,
           count(*) AS counted
    FROM known_events
    GROUP BY delivered, event_date
    UNION ALL
    SELECT unnest(['user', 'item', 'user_item', 'category', 'user_category']) || '_totals', NULL, behavior, counted
    FROM (SELECT behavior, count(*) AS counted FROM history WHERE age > 10 GROUP BY behavior)
)
SELECT stored_table, event_date, behavior, counted AS expected_events, counted AS stored_events, 'equal' AS verdict
FROM parts
