-- Candidates built anew for each window, against the day's purchases.
WITH pairs AS (
    SELECT DISTINCT days, user_id, item_id FROM range(1, 11) AS windows(days) LEFT JOIN item_history ON age <= days
),
counted AS (
    SELECT days::INT AS window_days, count(c.user_id) AS candidates, (SELECT count(*) FROM day_purchases) AS purchases,
           count(p.user_id) AS hits
    FROM pairs c LEFT JOIN day_purchases p ON p.user_id = c.user_id AND p.item_id = c.item_id
    GROUP BY days
)
SELECT *, hits / nullif(purchases, 0) AS recall_rate FROM counted
