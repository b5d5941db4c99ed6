-- Each purchase looked up in the output of every stage of the cascade.
SELECT user_id, item_id, last_touch_ts, prefilter_score, score,
       CASE WHEN (user_id, item_id) IN (SELECT user_id, item_id FROM select_pairs_cascade) THEN 'selected'
            WHEN (user_id, item_id) IN (SELECT user_id, item_id FROM cascade_prefilter) THEN 'below_threshold'
            WHEN (user_id, item_id) IN (SELECT user_id, item_id FROM candidate_pairs) THEN 'stopped_at_gate'
            WHEN last_touch_ts IS NOT NULL THEN 'not_a_candidate'
            ELSE 'never_touched' END AS outcome
FROM day_purchases
LEFT JOIN (SELECT user_id, item_id, max(ts) AS last_touch_ts FROM history GROUP BY ALL) USING (user_id, item_id)
LEFT JOIN ensemble_scores USING (user_id, item_id)
