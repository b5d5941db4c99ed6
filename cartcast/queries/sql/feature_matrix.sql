-- All features of every candidate, as one array per grain in order of name.
SELECT user_id, item_id, category_id,
       list(value ORDER BY feature) FILTER (grain = 'u') AS u_features,
       list(value ORDER BY feature) FILTER (grain = 'i') AS i_features,
       list(value ORDER BY feature) FILTER (grain = 'ui') AS ui_features,
       list(value ORDER BY feature) FILTER (grain = 'c') AS c_features,
       list(value ORDER BY feature) FILTER (grain = 'uc') AS uc_features
FROM candidate_values
GROUP BY ALL
