-- Device, system and browser of every raw record.
SELECT row_id,
    CASE WHEN user_agent LIKE '%iPod%' THEN 'iPod'
        WHEN user_agent LIKE '%iPad%' THEN 'iPad'
        WHEN user_agent LIKE '%iPhone%' THEN 'iPhone'
        WHEN user_agent LIKE '%Android%' AND user_agent LIKE '%Tablet%' THEN 'Generic Tablet'
        WHEN regexp_matches(user_agent, 'Android|Windows CE') THEN 'Generic Smartphone'
        WHEN user_agent LIKE '%Macintosh%' THEN 'Mac'
        ELSE 'Desktop' END AS device_type,
    CASE WHEN regexp_matches(user_agent, 'iPod|iPad|iPhone') THEN 'iOS'
        WHEN user_agent LIKE '%Android%' THEN 'Android'
        WHEN user_agent LIKE '%Windows%' THEN 'Windows'
        WHEN user_agent LIKE '%Mac OS X%' THEN 'Mac OS X'
        WHEN user_agent LIKE '%Linux%' THEN 'Linux'
        ELSE 'Other' END AS os,
    CASE WHEN user_agent LIKE '%CriOS%' THEN 'Chrome Mobile iOS'
        WHEN user_agent LIKE '%FxiOS%' THEN 'Firefox iOS'
        WHEN user_agent LIKE '%Opera%' THEN 'Opera'
        WHEN regexp_matches(user_agent, 'MSIE|Trident') THEN 'IE'
        WHEN user_agent LIKE '%Firefox%' THEN if(os = 'Android', 'Firefox Mobile', 'Firefox')
        WHEN user_agent LIKE '%Chrome%' THEN 'Chrome'
        WHEN user_agent LIKE '%Safari%' THEN if(os = 'iOS', 'Mobile Safari', 'Safari')
        ELSE 'Other' END AS browser
FROM activity_raw
