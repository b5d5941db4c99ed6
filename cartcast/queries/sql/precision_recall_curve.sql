-- The survivors above each threshold against the day's purchases.
WITH marked AS (
    SELECT score, p.user_id AS buyer
    FROM survivor_scores s LEFT JOIN day_purchases p ON p.user_id = s.user_id AND p.item_id = s.item_id
),
counted AS (
    SELECT grid_no, threshold, count(score) AS selected, count(buyer) AS hits
    FROM threshold_grid LEFT JOIN marked ON score > threshold
    GROUP BY ALL
)
SELECT counted.*, hits / nullif(selected, 0) AS precision_rate, hits / nullif(purchases, 0) AS recall_rate,
       2 * hits / nullif(selected + purchases, 0) AS f1
FROM counted, (SELECT count(*) AS purchases FROM day_purchases)
