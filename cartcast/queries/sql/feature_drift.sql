-- Each model feature's distribution on the training day against the prediction day.
-- days: 2014-12-18 2014-12-19
WITH marked AS (
    SELECT feature, value, as_of = DATE '2014-12-18' AS train FROM slot_values
),
shares AS (
    SELECT *, count(value) FILTER (train) OVER up_to / nullif(count(value) FILTER (train) OVER whole, 0) AS train_share,
           count(value) FILTER (NOT train) OVER up_to
               / nullif(count(value) FILTER (NOT train) OVER whole, 0) AS test_share
    FROM marked
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT feature,
       avg((value IS NULL)::INT) FILTER (train) AS train_null_share,
       avg((value IS NULL)::INT) FILTER (NOT train) AS test_null_share,
       avg(value::DOUBLE) FILTER (train) AS train_mean, avg(value::DOUBLE) FILTER (NOT train) AS test_mean,
       max(abs(train_share - test_share)) AS ks_distance
FROM feature_manifest LEFT JOIN shares USING (feature)
GROUP BY ALL
