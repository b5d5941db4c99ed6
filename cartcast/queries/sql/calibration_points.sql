-- The training day's ensemble scores with their labels, to which the calibration is fitted.
-- days: 2014-12-18
SELECT score, label FROM ensemble_scores JOIN day_labels USING (user_id, item_id)
