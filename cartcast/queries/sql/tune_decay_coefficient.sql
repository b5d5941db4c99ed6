-- Decayed activity under eight settings, with every bought candidate compared to every other.
-- The unit is the least common multiple of 1 to 31, so that all weights are whole.
WITH settings AS (
    SELECT window_days, coefficient FROM unnest([5, 10]) AS w(window_days), unnest([0, 1, 2, 3]) AS k(coefficient)
),
scored AS (
    SELECT window_days, coefficient, user_id, item_id, label,
           sum(listings * (72201776446800::HUGEINT // (1 + coefficient * age))) AS activity
    FROM pair_history JOIN day_labels USING (user_id, item_id) JOIN settings ON age <= window_days
    GROUP BY ALL
),
areas AS (
    SELECT window_days, coefficient, avg((sign(b.activity - o.activity) + 1) / 2) AS auc
    FROM scored b JOIN scored o USING (window_days, coefficient)
    WHERE b.label = 1 AND o.label = 0
    GROUP BY ALL
),
favourites AS (
    SELECT * FROM scored
    QUALIFY row_number() OVER (PARTITION BY window_days, coefficient, user_id ORDER BY activity DESC, item_id) = 1
)
SELECT window_days, coefficient, auc, count(*) FILTER (label = 1) AS top_hits
FROM settings LEFT JOIN areas USING (window_days, coefficient) LEFT JOIN favourites USING (window_days, coefficient)
GROUP BY ALL
