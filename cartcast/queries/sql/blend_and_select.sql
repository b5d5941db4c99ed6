-- The blended pairs above the best threshold.
SELECT user_id, item_id, score, threshold FROM blended_scores JOIN threshold_curve ON is_best AND score > threshold
