-- The rows and users that break each consistency rule. The added row of nulls is checked by no
-- rule, and keeps all seven in the result of an empty table.
SELECT rule_name, count(holds) AS checked_rows, count(*) FILTER (NOT holds) AS failing_rows,
    count(DISTINCT user_id) FILTER (NOT holds) AS failing_users
FROM (
    SELECT user_id,
        account_created <= account_updated AS created_before_updated,
        account_updated <= account_deleted AS updated_before_deleted,
        account_created <= login_time AS created_before_login,
        login_time <= account_deleted AS login_before_deleted,
        login_time < logout_time AS login_before_logout,
        abs(session_duration_minutes::DECIMAL(28, 2) * 60_000_000
            - (epoch_us(logout_time) - epoch_us(login_time))) <= 600_000 AS duration_matches,
        is_active = if(account_deleted IS NULL, 'yes', 'no') AS flag_matches_deletion
    FROM (FROM user_activity UNION ALL BY NAME SELECT NULL AS user_id))
UNPIVOT INCLUDE NULLS (holds FOR rule_name IN (COLUMNS(* EXCLUDE (user_id))))
GROUP BY rule_name
