-- The candidates that pass the gate.
SELECT user_id, item_id, category_id, prefilter_score
FROM candidate_pairs JOIN ensemble_scores USING (user_id, item_id)
WHERE prefilter_score > 2
