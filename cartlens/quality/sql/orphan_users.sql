-- The users who are not in the user dimension.
-- uses: dim_user
SELECT user_id, count(*) AS staged_rows, max(login_time) AS last_login,
    max(account_deleted) AS account_deleted,
    coalesce(sum(price) FILTER (purchase_status = 'completed'), 0)::DOUBLE AS revenue
FROM user_activity ANTI JOIN dim_user USING (user_id)
WHERE user_id IS NOT NULL GROUP BY user_id
