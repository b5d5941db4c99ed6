-- The full ensemble's scores of the pairs that pass the prefilter.
SELECT user_id, item_id, score FROM ensemble_scores WHERE prefilter_score > 2
