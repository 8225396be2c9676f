-- The first message of every email.
-- uses: typed_messages
SELECT email, message_id, sent_at, user_id, count(*) OVER (PARTITION BY email) AS messages
FROM typed_messages
QUALIFY row_number() OVER (PARTITION BY email ORDER BY sent_at, message_id) = 1
