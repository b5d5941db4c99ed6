-- The stand-alone model's scores over logged and delivered events.
-- days: 2014-12-22
-- with deliveries
SELECT user_id, item_id, category_id, score FROM day_scores WHERE model_no = 50
