-- Each run of equal profiles of a user, with its period.
WITH updates AS (
    SELECT user_id, account_updated AS valid_from,
        {state: max(state), company: max(company), job_title: max(job_title),
            is_active: max(is_active)} AS profile
    FROM (FROM user_activity UNION ALL BY NAME FROM activity_loads)
    WHERE user_id IS NOT NULL AND account_updated IS NOT NULL
    GROUP BY ALL),
changes AS (
    FROM updates
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY valid_from))
SELECT user_id, (row_number() OVER timeline)::INTEGER AS version, valid_from,
    lead(valid_from) OVER timeline AS valid_to, profile.*
FROM changes WINDOW timeline AS (PARTITION BY user_id ORDER BY valid_from)
