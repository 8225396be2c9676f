-- The staged columns of the history.
-- uses: keyed_activity
SELECT user_id, product_name, login_time, logout_time, session_duration_minutes, price,
    purchase_status, device_type, user_agent, is_active, account_created, account_updated,
    account_deleted, ip_address, os, browser, session_id, transact_id
FROM keyed_activity WHERE load_date IS NULL
