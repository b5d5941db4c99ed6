-- Four ways of choosing pairs against the day's purchases.
WITH chosen AS (
    SELECT 'cascade' AS method, user_id, item_id FROM select_pairs_cascade
    UNION ALL
    SELECT 'single_model', user_id, item_id FROM select_pairs_single_model
    UNION ALL
    SELECT 'open_carts', user_id, item_id FROM open_carts
    UNION ALL
    SELECT 'all_candidates', user_id, item_id FROM candidate_pairs
),
counted AS (
    SELECT method, count(c.user_id) AS selected, (SELECT count(*) FROM day_purchases) AS purchases,
           count(p.user_id) AS hits
    FROM unnest(['cascade', 'single_model', 'open_carts', 'all_candidates']) AS methods(method)
    LEFT JOIN chosen c USING (method)
    LEFT JOIN day_purchases p ON p.user_id = c.user_id AND p.item_id = c.item_id
    GROUP BY method
)
SELECT *, hits / nullif(selected, 0) AS precision_rate, hits / nullif(purchases, 0) AS recall_rate,
       2 * hits / nullif(selected + purchases, 0) AS f1
FROM counted
