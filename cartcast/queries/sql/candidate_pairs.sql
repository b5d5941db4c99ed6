-- The catalogue items that each user touched in the last five days.
SELECT * EXCLUDE (as_of) FROM day_candidates
