-- Every session with the sum of all prices of its user.
SELECT user_id, login_time, purchase_status, price,
    coalesce(sum(price) FILTER (user_id IS NOT NULL) OVER (PARTITION BY user_id), 0)::DOUBLE
        AS customer_lifetime_value
FROM user_activity
