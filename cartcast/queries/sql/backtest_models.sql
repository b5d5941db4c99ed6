-- Each model's area under the ROC curve on two days, by the rank-sum formula.
-- days: 2014-12-18 2014-12-19
WITH ranked AS (
    SELECT as_of, model_no, label, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
    FROM day_scores JOIN day_labels USING (as_of, user_id, item_id)
    WINDOW ascending AS (PARTITION BY as_of, model_no ORDER BY score)
)
SELECT as_of, model_no, count(label) AS candidates, count(*) FILTER (label = 1) AS bought,
       (sum(mean_rank * label) - bought * (bought + 1) / 2) / nullif(bought * (candidates - bought), 0) AS auc
FROM prediction_days CROSS JOIN score_models LEFT JOIN ranked USING (as_of, model_no)
GROUP BY as_of, model_no
