-- The history, without a load date, and the loads, with their hashed keys.
SELECT * EXCLUDE (session_text), md5(session_text) AS session_id,
    md5(session_text || '-' || coalesce(product_name, '_dbt_utils_surrogate_key_null_'))
        AS transact_id
FROM (
    SELECT *, coalesce(user_id, '_dbt_utils_surrogate_key_null_') || '-'
        || coalesce(login_time::TEXT, '_dbt_utils_surrogate_key_null_') AS session_text
    FROM (FROM user_activity UNION ALL BY NAME FROM activity_loads))
