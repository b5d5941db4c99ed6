-- The pairs in the last stage's result file.
SELECT user_id, item_id FROM blend_and_select
