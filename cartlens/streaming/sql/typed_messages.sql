-- The well-formed messages with the fields that the feed jobs use, stripped and typed.
-- uses: ingest_api_messages
SELECT * EXCLUDE (login_time, logout_time),
    TRY_CAST(regexp_extract(
        COLUMNS('_time$'),
        '^(?:[1-9]\d\d\d|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d'
        || '(?:[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)?$') AS TIMESTAMP)
FROM (
    SELECT message_id, sent_at, price,
        regexp_replace(
            nullif(COLUMNS('user_id|email|is_active|_time|product_name|purchase_status'), ''),
            '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
    FROM ingest_api_messages)
