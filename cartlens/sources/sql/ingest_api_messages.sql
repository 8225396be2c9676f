-- The raw fields of every message whose payload is one JSON object.
WITH records AS (
    SELECT message_id, sent_at, unnest(json_transform(payload, '{
        "user_id": "TEXT", "first_name": "TEXT", "last_name": "TEXT", "email": "TEXT",
        "date_of_birth": "TEXT", "phone_number": "TEXT", "address": "TEXT", "city": "TEXT",
        "state": "TEXT", "postal_code": "TEXT", "country": "TEXT", "company": "TEXT",
        "job_title": "TEXT", "ip_address": "TEXT", "is_active": "TEXT", "login_time": "TEXT",
        "logout_time": "TEXT", "account_created": "TEXT", "account_updated": "TEXT",
        "account_deleted": "TEXT", "session_duration_minutes": "TEXT", "product_id": "TEXT",
        "product_name": "TEXT", "price": "TEXT", "purchase_status": "TEXT", "user_agent": "TEXT"}'))
    FROM (SELECT DISTINCT * FROM api_messages)
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END),
numbers AS (
    SELECT message_id, nullif(nullif(TRY_CAST(regexp_extract(
        COLUMNS('^session_duration_minutes$|^price$'),
        '^[\t-\r\x{85}\p{Z}]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\t-\r\x{85}\p{Z}]*$', 1)
        AS DOUBLE), 'inf'), '-inf')
    FROM records)
SELECT r.* REPLACE (n.session_duration_minutes AS session_duration_minutes, n.price AS price)
FROM records r JOIN numbers n USING (message_id)
