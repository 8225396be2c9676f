-- New, retained, returning and lapsed users of every month.
WITH presence AS (
    SELECT DISTINCT user_id, date_trunc('month', login_time) AS month
    FROM user_activity WHERE user_id IS NOT NULL AND login_time IS NOT NULL),
moves AS (
    SELECT month, CASE WHEN lag(month) OVER timeline IS NULL THEN 'new'
        WHEN lag(month) OVER timeline = month - INTERVAL 1 MONTH THEN 'retained'
        ELSE 'returning' END AS move
    FROM presence WINDOW timeline AS (PARTITION BY user_id ORDER BY month)
    UNION ALL
    SELECT month, 'lapsed'
    FROM (SELECT user_id, month + INTERVAL 1 MONTH AS month FROM presence EXCEPT FROM presence))
SELECT month::DATE AS month_start, count(*) FILTER (move <> 'lapsed') AS active_users,
    count(*) FILTER (move = 'new') AS new_users,
    count(*) FILTER (move = 'retained') AS retained_users,
    count(*) FILTER (move = 'returning') AS returning_users,
    count(*) FILTER (move = 'lapsed') AS lapsed_users
FROM (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM presence)
LEFT JOIN moves USING (month)
GROUP BY month
