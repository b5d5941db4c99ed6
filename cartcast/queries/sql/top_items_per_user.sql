-- Each user's three best blended scores.
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id))::INT AS place, item_id, score
FROM blended_scores
QUALIFY place <= 3
