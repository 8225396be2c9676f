-- Every stripped record with its times and numbers read, and the result of each validity test.
-- uses: stripped_activity
WITH typed AS (
    SELECT * EXCLUDE (date_of_birth, login_time, logout_time, account_created, account_updated,
            account_deleted, session_duration_minutes, price, purchase_status),
        TRY_CAST(regexp_extract(
            COLUMNS('^date_of_birth$|_time$|^account_'),
            '^(?:[1-9]\d\d\d|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d'
            || '(?:[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)?$') AS TIMESTAMP),
        nullif(nullif(TRY_CAST(regexp_extract(
            COLUMNS('^session_duration_minutes$|^price$'),
            '^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$') AS DOUBLE), 'inf'), '-inf'),
        lower(purchase_status) AS purchase_status
    FROM stripped_activity)
SELECT * REPLACE (date_of_birth::DATE AS date_of_birth),
    coalesce(login_time <= logout_time, false) AS valid_session,
    coalesce(price > 0, false) AS valid_price,
    coalesce(purchase_status IN ('pending', 'completed', 'failed'), false) AS valid_status
FROM typed
