-- The blended pairs above each threshold, counted anew for each.
SELECT grid_no, threshold, count(score) AS selected, abs(count(score) - 38000) AS gap,
       row_number() OVER (ORDER BY abs(count(score) - 38000), grid_no) = 1 AS is_best
FROM threshold_grid LEFT JOIN blended_scores ON score > threshold
GROUP BY grid_no, threshold
