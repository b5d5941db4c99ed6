-- Blended scores of the pairs that all models have reported.
SELECT user_id, item_id, count(DISTINCT model_no)::INT AS model_count,
       if(count(DISTINCT model_no) = 50, sum(score) / 50, NULL) AS score
FROM usable_predictions
GROUP BY user_id, item_id
