-- Mean and spread of the 50 models' scores for every candidate.
SELECT user_id, item_id, sum(s.score) / 50 AS score, sum(s.score) FILTER (model_no < 5) / 5 AS prefilter_score,
       min(s.score) AS min_score, max(s.score) AS max_score, stddev_pop(s.score) AS score_stddev
FROM day_scores s
WHERE model_no BETWEEN 0 AND 49
GROUP BY ALL
