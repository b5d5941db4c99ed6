-- Hours since each candidate pair's last events.
SELECT * EXCLUDE (as_of) FROM day_pair_recency
