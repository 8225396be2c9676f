-- Each product's highest price and the alphabetically last tier among its rows.
SELECT product_name, max(price) AS price,
    CASE WHEN bool_or(price >= 500 AND price < 1000) THEN 'Standard'
        WHEN bool_or(price >= 1000 AND price < 2500) THEN 'Premium'
        WHEN bool_or(price >= 2500 OR price IS NULL) THEN 'Luxury'
        ELSE 'Budget' END AS price_tier
FROM user_activity WHERE product_name IS NOT NULL
GROUP BY product_name
