-- Each user's runs of sessions with gaps of at most 30 minutes.
WITH marked AS (
    SELECT *, login_time > INTERVAL 30 MINUTE + max(logout_time) OVER (
        PARTITION BY user_id ORDER BY login_time, logout_time
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_break
    FROM (SELECT DISTINCT user_id, login_time, logout_time FROM user_activity)
    WHERE user_id IS NOT NULL AND login_time <= logout_time)
SELECT user_id, min(login_time) AS visit_start, max(logout_time) AS visit_end, count(*) AS sessions
FROM (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY user_id ORDER BY login_time) AS visit
    FROM marked)
GROUP BY user_id, visit
