-- The users of each sign-up month who log in a number of months later.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM (
        SELECT user_id, date_trunc('month', min(account_created))::DATE AS cohort_month
        FROM user_activity WHERE user_id IS NOT NULL GROUP BY user_id))
SELECT cohort_month, date_diff('month', cohort_month, login_time)::INTEGER AS month_offset,
    cohort_users, count(DISTINCT user_id) AS active_users,
    100 * active_users / cohort_users AS retention_rate
FROM members JOIN user_activity USING (user_id)
WHERE month_offset >= 0 GROUP BY 1, 2, 3
