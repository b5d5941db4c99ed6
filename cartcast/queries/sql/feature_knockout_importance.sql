-- The stand-alone model walked once for each feature, with that feature missing.
WITH RECURSIVE walk AS (
    SELECT m.slot AS gone, user_id, item_id, model_no, tree_no, node_no
    FROM candidate_pairs, feature_manifest m, model_nodes
    WHERE model_no = 50 AND node_no = 0
    UNION ALL
    SELECT w.* EXCLUDE (node_no),
           CASE WHEN v.value IS NULL OR slot = gone THEN n.missing_node
                WHEN v.value < n.split_value THEN n.yes_node
                ELSE n.no_node END
    FROM walk w
    JOIN model_nodes n USING (model_no, tree_no, node_no)
    JOIN slot_values v USING (user_id, item_id, slot)
),
reduced AS (
    SELECT gone AS slot, user_id, item_id, model_no, min(base_score)::DOUBLE + sum(leaf_value::DOUBLE) AS reduced_score
    FROM walk JOIN model_nodes n USING (model_no, tree_no, node_no) JOIN score_models USING (model_no)
    WHERE n.slot = -1
    GROUP BY ALL
)
SELECT feature, count(*) FILTER (score <> reduced_score) AS changed_pairs,
       count(*) FILTER ((score > 1.3::DOUBLE) <> (reduced_score > 1.3::DOUBLE)) AS gate_flips,
       avg(abs(score - reduced_score)) AS mean_abs_change
FROM feature_manifest LEFT JOIN reduced USING (slot) LEFT JOIN day_scores USING (user_id, item_id, model_no)
GROUP BY ALL
