-- Each cart with the first purchase of its product within the following week.
WITH carts AS (
    SELECT user_id, product_name, login_time AS cart_time, max(price) AS cart_price
    FROM user_activity
    WHERE purchase_status = 'pending'
        AND user_id IS NOT NULL AND product_name IS NOT NULL AND login_time IS NOT NULL
    GROUP BY ALL)
SELECT carts.*, min(login_time) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(cart_time)) / 3600e6 AS hours_to_recover
FROM carts LEFT JOIN user_activity bought
    ON bought.user_id = carts.user_id AND bought.product_name = carts.product_name
    AND purchase_status = 'completed'
    AND login_time > cart_time AND login_time <= cart_time + INTERVAL 168 HOUR
GROUP BY 1, 2, 3, 4
