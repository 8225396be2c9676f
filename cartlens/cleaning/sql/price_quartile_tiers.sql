-- Every session in a tier by the interpolated quartiles of all prices.
SELECT user_id, login_time, product_name, price,
    CASE WHEN coalesce(list_unique(edges), 0) < 5 THEN 'Standard'
        WHEN price <= edges[2] THEN 'Budget'
        WHEN price <= edges[3] THEN 'Standard'
        WHEN price <= edges[4] THEN 'Premium'
        WHEN price > edges[4] THEN 'Luxury' END AS price_tier
FROM (
    SELECT *, quantile_cont(price::DECIMAL(14, 4), [0, 0.25, 0.5, 0.75, 1]) OVER () AS edges
    FROM user_activity)
