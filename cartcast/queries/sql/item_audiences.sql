-- Each catalogue item's hundred best blended scores above 2.
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id))::INT AS place, user_id, score,
       count(*) OVER (PARTITION BY item_id) AS audience_size
FROM blended_scores
WHERE score > 2 AND item_id IN (SELECT item_id FROM item_catalog)
QUALIFY place <= 100
