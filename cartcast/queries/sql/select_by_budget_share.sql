-- The blended pairs above the threshold that comes nearest to a fifth of them.
WITH best AS (
    SELECT threshold
    FROM threshold_curve
    ORDER BY abs(selected - (SELECT count(*) // 5 FROM blended_scores)), threshold
    LIMIT 1
)
SELECT * FROM blended_scores JOIN best ON score > threshold
