-- Each all-history profile beside its five ten-day decayed sums (d_).
SELECT p.*, d.n_view AS d_view, d.n_fav AS d_fav, d.n_cart AS d_cart, d.n_buy AS d_buy, d.n_total AS d_total
FROM profiles p
LEFT JOIN profiles d
  ON d.as_of = p.as_of AND d.prefix = p.prefix || 'd10_' AND d.user_id IS NOT DISTINCT FROM p.user_id
 AND d.item_id IS NOT DISTINCT FROM p.item_id AND d.category_id IS NOT DISTINCT FROM p.category_id
WHERE p.prefix IN ('i_', 'ui_', 'uc_')
