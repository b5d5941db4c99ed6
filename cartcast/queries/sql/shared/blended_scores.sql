-- Each pair's predictions summed and divided by the size of the ensemble.
SELECT user_id, item_id, sum(score) / 50 AS score FROM usable_predictions GROUP BY ALL
