-- Mean ranks within each user. Weights are whole multiples of 1/3465, so that equal scores tie exactly.
WITH scores AS (
    SELECT as_of, user_id, item_id, sum(3465 // (1 + 2 * age)) AS everything,
           sum(3465 // (1 + 2 * age)) FILTER (behavior = 3) AS carts
    FROM history WHERE age <= 5 GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY as_of, user_id ORDER BY everything DESC) AS total_place,
           row_number() OVER (PARTITION BY as_of, user_id ORDER BY carts DESC NULLS LAST) AS cart_place
    FROM scores
)
SELECT as_of, user_id, item_id, everything / 3465 AS total_score, carts / 3465 AS cart_score,
       avg(total_place) OVER (PARTITION BY as_of, user_id, everything) AS ui_d5_total_rank,
       if(carts IS NULL, NULL, avg(cart_place) OVER (PARTITION BY as_of, user_id, carts)) AS ui_d5_cart_rank
FROM placed
