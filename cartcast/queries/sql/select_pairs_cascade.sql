-- The survivors above the threshold that comes nearest to the budget.
WITH best AS (
    SELECT threshold
    FROM threshold_grid LEFT JOIN survivor_scores ON score > threshold
    GROUP BY threshold
    ORDER BY abs(count(score) - 38000), threshold
    LIMIT 1
)
SELECT * FROM survivor_scores JOIN best ON score > threshold
