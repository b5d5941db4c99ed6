-- Each user's candidates in order of rank.
SELECT user_id, item_id, category_id, total_score, ui_d5_total_rank,
       (row_number() OVER (PARTITION BY user_id ORDER BY ui_d5_total_rank, item_id))::INT AS place
FROM candidate_pairs JOIN user_item_ranks USING (user_id, item_id)
