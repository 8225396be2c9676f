-- The greatest value of every attribute over each user's active rows.
SELECT user_id, max(COLUMNS([
    'first_name', 'last_name', 'email', 'date_of_birth', 'address', 'state', 'country', 'company',
    'job_title', 'is_active']))
FROM user_activity WHERE is_active = 'yes' AND user_id IS NOT NULL
GROUP BY user_id
