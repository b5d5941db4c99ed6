-- Each group as the items reached from its smallest one.
WITH RECURSIVE links AS (
    SELECT item_a, item_b FROM bought_together_items UNION SELECT item_b, item_a FROM bought_together_items
),
reached(origin, item_id) AS (
    SELECT item_a, item_a FROM links GROUP BY item_a HAVING item_a < min(item_b)
    UNION
    SELECT origin, item_b FROM reached JOIN links ON item_a = item_id
)
SELECT item_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY item_id
