-- Every candidate's features, score and fate in a run on a log that never held the crawlers.
-- without: crawler_accounts
WITH corrected AS (
    SELECT user_id, item_id,
           (max(value) FILTER (feature = 'i_total'))::BIGINT AS i_total,
           max(value) FILTER (feature = 'i_d10_total') AS i_d10_total,
           (max(value) FILTER (feature = 'c_total'))::BIGINT AS c_total,
           max(value) FILTER (feature = 'c_d10_total') AS c_d10_total
    FROM candidate_values
    GROUP BY user_id, item_id
)
SELECT corrected.*, survivor.score, chosen.score IS NOT NULL AS selected
FROM corrected
LEFT JOIN survivor_scores survivor USING (user_id, item_id)
LEFT JOIN select_pairs_cascade chosen USING (user_id, item_id)
