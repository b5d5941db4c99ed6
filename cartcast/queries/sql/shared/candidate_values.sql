-- Every feature of every candidate, nulls included. The letters of a feature's prefix say which ids it belongs to.
SELECT c.*, n.feature, n.grain, v.value
FROM day_candidates c
CROSS JOIN (SELECT feature, split_part(feature, '_', 1) AS grain FROM feature_names) n
LEFT JOIN feature_values v
  ON v.as_of = c.as_of AND v.feature = n.feature
 AND v.user_id IS NOT DISTINCT FROM if(contains(n.grain, 'u'), c.user_id, NULL)
 AND v.item_id IS NOT DISTINCT FROM if(contains(n.grain, 'i'), c.item_id, NULL)
 AND v.category_id IS NOT DISTINCT FROM if(contains(n.grain, 'c'), c.category_id, NULL)
