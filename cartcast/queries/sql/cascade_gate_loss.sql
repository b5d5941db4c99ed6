-- What each of nine gates keeps and loses.
SELECT i::INT AS gate_no, i / 4 AS gate, count(*) FILTER (prefilter_score > i / 4) AS survivors,
       count(*) FILTER (prefilter_score <= i / 4 AND score > i / 4) AS lost,
       count(*) FILTER (prefilter_score > i / 4 AND score <= i / 4) AS sunk,
       count(*) FILTER (prefilter_score > i / 4 AND label = 1) AS bought_kept,
       count(*) FILTER (prefilter_score <= i / 4 AND label = 1) AS bought_lost
FROM range(4, 13) AS gates(i)
LEFT JOIN (SELECT * FROM ensemble_scores JOIN day_labels USING (user_id, item_id)) ON true
GROUP BY i
