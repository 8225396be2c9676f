-- Funnel counts, value and latest outcome of every user.
SELECT user_id, count(*) AS total_visits,
    count(*) FILTER (session_duration_minutes > 5) AS engaged_sessions,
    count(*) FILTER (purchase_status = 'pending') AS cart_additions,
    count(*) FILTER (purchase_status = 'completed') AS purchases,
    coalesce(sum(price) FILTER (purchase_status = 'completed'), 0)::DOUBLE AS revenue,
    coalesce(sum(price), 0)::DOUBLE AS customer_lifetime_value,
    last_login, max(purchase_status) FILTER (login_time = last_login) AS last_status
FROM (SELECT *, max(login_time) OVER (PARTITION BY user_id) AS last_login FROM user_activity)
WHERE user_id IS NOT NULL GROUP BY ALL
