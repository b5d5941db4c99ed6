-- The 502 features.
WITH profile_names(name) AS (
    SELECT unnest(['view', 'fav', 'cart', 'buy', 'view_fav', 'view_cart', 'view_buy', 'fav_cart', 'fav_buy', 'cart_buy',
                   'total', 'conv1', 'conv2', 'conv3', 'view_share', 'fav_share', 'cart_share', 'fav_cart_share',
                   'buy_share'])
)
SELECT prefix || name AS feature FROM profile_names, unnest(['u_', 'i_', 'ui_', 'c_', 'uc_']) AS p(prefix)
UNION ALL
SELECT prefix || h || '_' || name FROM profile_names, unnest(['u_d', 'c_d']) AS p(prefix), range(1, 11) AS horizons(h)
UNION ALL
SELECT prefix || name
FROM unnest(['i_d10_', 'ui_d10_', 'uc_d10_']) AS p(prefix), unnest(['view', 'fav', 'cart', 'buy', 'total']) AS n(name)
UNION ALL
SELECT prefix || name || '_hours'
FROM unnest(['ui_', 'uc_']) AS p(prefix), unnest(['view', 'fav', 'cart', 'buy']) AS n(name)
UNION ALL
SELECT unnest(['ui_d5_total_rank', 'ui_d5_cart_rank', 'uc_view_to_buy_hours', 'uc_converter_views'])
