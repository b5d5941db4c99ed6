-- The cascade's thresholds.
SELECT i::INT AS grid_no, i / 500 AS threshold FROM range(500, 2500) AS grid(i)
