-- The labels of each agent's latest login.
SELECT user_agent, device_type, os, browser
FROM user_activity WHERE user_agent IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY user_agent ORDER BY
    login_time DESC NULLS LAST, device_type DESC NULLS LAST, os DESC NULLS LAST,
    browser DESC NULLS LAST)
