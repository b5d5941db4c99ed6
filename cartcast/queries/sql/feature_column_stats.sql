-- Counts, range and mean of each feature over all candidates.
SELECT feature, count(value) AS filled, count(user_id) - count(value) AS null_count,
       count(*) FILTER (value = 0) AS zero_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM feature_names LEFT JOIN candidate_values USING (feature)
GROUP BY ALL
