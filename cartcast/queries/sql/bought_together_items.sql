-- All pairs within all baskets, counted.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS held
    FROM (SELECT DISTINCT user_id, event_date, item_id FROM item_history WHERE behavior = 4)
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS baskets, a.held AS baskets_a, b.held AS baskets_b,
       count(*) * (SELECT count(DISTINCT (user_id, event_date)) FROM members) / (a.held * b.held) AS lift
FROM members a JOIN members b USING (user_id, event_date)
WHERE a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.held, b.held
HAVING count(*) >= 2
