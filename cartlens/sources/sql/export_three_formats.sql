-- The source once per format; only CSV turns empty text into null.
SELECT unnest(['json', 'parquet']) AS format, * FROM user_activity
UNION ALL BY NAME
SELECT 'csv' AS format,
    date_of_birth, login_time, logout_time, account_created, account_updated, account_deleted,
    session_duration_minutes, price,
    nullif(COLUMNS(* EXCLUDE (
        date_of_birth, login_time, logout_time, account_created, account_updated, account_deleted,
        session_duration_minutes, price)), '')
FROM user_activity
