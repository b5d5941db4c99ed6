-- Each ensemble model's score for each survivor.
SELECT model_no, user_id, item_id, score
FROM day_scores SEMI JOIN cascade_prefilter USING (user_id, item_id)
WHERE model_no BETWEEN 0 AND 49
