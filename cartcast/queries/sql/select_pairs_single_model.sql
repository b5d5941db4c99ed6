-- The stand-alone model's pairs above its gate and above the threshold that comes nearest to its budget.
WITH gated AS (
    SELECT user_id, item_id, score FROM day_scores WHERE model_no = 50 AND score > 1.3::DOUBLE
),
best AS (
    SELECT i / 100 AS threshold
    FROM range(1000) AS grid(i) LEFT JOIN gated ON score > i / 100
    GROUP BY i
    ORDER BY abs(count(score) - 33000), i
    LIMIT 1
)
SELECT * FROM gated JOIN best ON score > threshold
