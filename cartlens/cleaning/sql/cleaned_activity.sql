-- The first record of every email, if it is valid, typed and labelled.
-- uses: basic_clean, classify_user_agents
SELECT b.* REPLACE (
        t.date_of_birth AS date_of_birth, t.login_time AS login_time, t.logout_time AS logout_time,
        t.account_created AS account_created, t.account_updated AS account_updated,
        t.account_deleted AS account_deleted, t.price AS price,
        t.session_duration_minutes AS session_duration_minutes,
        t.purchase_status AS purchase_status),
    device_type, os, browser
FROM basic_clean b JOIN typed_activity t USING (row_id) JOIN classify_user_agents USING (row_id)
WHERE valid_session AND valid_price AND valid_status
