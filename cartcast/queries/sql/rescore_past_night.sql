-- The night's selection beside that of the ensemble's second half, under a lower gate and the first one's size.
WITH rescored AS (
    SELECT user_id, item_id, sum(s.score) / 25 AS score
    FROM day_scores s
    WHERE model_no BETWEEN 25 AND 49
    GROUP BY user_id, item_id
    HAVING sum(s.score) FILTER (model_no < 30) / 5 > 1.5
),
best AS (
    SELECT threshold
    FROM threshold_grid LEFT JOIN rescored ON score > threshold
    GROUP BY threshold
    ORDER BY abs(count(score) - (SELECT count(*) FROM select_pairs_cascade)), threshold
    LIMIT 1
)
SELECT user_id, item_id, earlier.score AS old_score, later.score AS new_score,
       CASE WHEN old_score IS NULL THEN 'added' WHEN new_score IS NULL THEN 'dropped' ELSE 'kept' END AS outcome,
       (SELECT threshold FROM best) AS threshold
FROM select_pairs_cascade earlier
FULL JOIN (SELECT * FROM rescored JOIN best ON score > threshold) later USING (user_id, item_id)
