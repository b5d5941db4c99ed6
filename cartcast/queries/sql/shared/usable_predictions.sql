-- The ensemble's predictions that have both ids and a finite score.
SELECT model_no, user_id, item_id, score::DOUBLE AS score
FROM model_predictions
WHERE model_no BETWEEN 0 AND 49 AND user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(score)
