-- The common buyers and the lift of every two products.
WITH purchases AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS buyers
    FROM (
        SELECT DISTINCT user_id, product_name FROM user_activity
        WHERE purchase_status = 'completed' AND user_id IS NOT NULL AND product_name IS NOT NULL))
SELECT a.product_name AS product_a, b.product_name AS product_b,
    a.buyers AS buyers_a, b.buyers AS buyers_b, count(*) AS buyers_both,
    buyers_both * (SELECT count(DISTINCT user_id) FROM purchases) / (a.buyers * b.buyers) AS lift
FROM purchases a JOIN purchases b ON a.user_id = b.user_id AND a.product_name < b.product_name
GROUP BY 1, 2, 3, 4
