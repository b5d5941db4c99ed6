-- Gaps, repeats and bad scores per model.
WITH usable AS (
    SELECT model_no, count(*) AS usable_rows, count(DISTINCT (user_id, item_id)) AS pairs,
           avg(p.score) AS mean_score, avg(abs(p.score - b.score)) AS mean_abs_diff
    FROM usable_predictions p JOIN blended_scores b USING (user_id, item_id)
    GROUP BY ALL
)
SELECT model_no, coalesce(n, 0) AS row_count, coalesce(n, 0) - coalesce(usable_rows, 0) AS unusable_rows,
       coalesce(usable_rows - pairs, 0) AS repeated_rows,
       (SELECT count(*) FROM blended_scores) - coalesce(pairs, 0) AS missing_pairs, mean_score, mean_abs_diff
FROM range(50) AS models(model_no)
LEFT JOIN (SELECT model_no, count(*) AS n FROM model_predictions GROUP BY ALL) USING (model_no)
LEFT JOIN usable USING (model_no)
