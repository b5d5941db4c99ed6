-- Every model's score for every candidate, by walking each tree from its root.
WITH RECURSIVE walk AS (
    SELECT as_of, user_id, item_id, category_id, model_no, tree_no, node_no
    FROM day_candidates, model_nodes
    WHERE node_no = 0
    UNION ALL
    SELECT w.* EXCLUDE (node_no),
           CASE WHEN v.value IS NULL THEN n.missing_node WHEN v.value < n.split_value THEN n.yes_node ELSE n.no_node END
    FROM walk w
    JOIN model_nodes n USING (model_no, tree_no, node_no)
    JOIN slot_values v USING (as_of, user_id, item_id, slot)
)
SELECT as_of, user_id, item_id, category_id, model_no, min(base_score)::DOUBLE + sum(leaf_value::DOUBLE) AS score
FROM walk JOIN model_nodes USING (model_no, tree_no, node_no) JOIN score_models USING (model_no)
WHERE slot = -1
GROUP BY ALL
