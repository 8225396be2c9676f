-- Records per combination of the coarse and the current labels.
-- uses: classify_user_agents
SELECT if(user_agent LIKE '%Mobile%', 'Mobile', 'Desktop') AS coarse_device,
    CASE WHEN user_agent LIKE '%Windows%' THEN 'Windows'
        WHEN user_agent LIKE '%Mac%' THEN 'MacOS'
        WHEN user_agent LIKE '%Linux%' THEN 'Linux'
        WHEN user_agent LIKE '%Android%' THEN 'Android'
        ELSE 'Other' END AS coarse_os,
    CASE WHEN user_agent LIKE '%Chrome%' THEN 'Chrome'
        WHEN user_agent LIKE '%Firefox%' THEN 'Firefox'
        WHEN user_agent LIKE '%Safari%' THEN 'Safari'
        ELSE 'Other' END AS coarse_browser,
    device_type, os, browser, count(*) AS records
FROM activity_raw JOIN classify_user_agents USING (row_id)
GROUP BY ALL
