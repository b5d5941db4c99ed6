-- Recencies and first conversions of the candidate user-categories.
SELECT * EXCLUDE (as_of) FROM day_user_category_times
