-- Each recently touched item's ranks for its user.
SELECT * EXCLUDE (as_of) FROM day_ranks
