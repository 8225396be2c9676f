-- The history and the loads in the columns of the narrow fact.
-- uses: keyed_activity
SELECT session_id, transact_id, user_id, product_name, login_time, logout_time,
    session_duration_minutes, price, purchase_status, device_type, user_agent, is_active,
    account_created, account_updated, account_deleted, ip_address, load_date
FROM keyed_activity
