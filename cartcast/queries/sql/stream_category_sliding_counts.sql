-- Each catalogue category's activity in the five days before every date.
SELECT category_id, event_date + age::INT AS as_of,
       count(*) FILTER (behavior = 1) AS view_count, count(*) FILTER (behavior = 2) AS fav_count,
       count(*) FILTER (behavior = 3) AS cart_count, count(*) FILTER (behavior = 4) AS buy_count,
       sum(60 // (1 + age)) / 60 AS decayed_total
FROM logged_events, range(1, 6) AS ages(age)
WHERE category_id IN (SELECT category_id FROM item_catalog)
GROUP BY ALL
