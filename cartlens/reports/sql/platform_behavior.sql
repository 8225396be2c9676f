-- Length, users and conversion of the platforms with more than ten rows.
-- uses: measured_fact
SELECT device_type, os, browser,
    round(avg(session_duration_minutes)::DECIMAL(28, 9), 2)::DOUBLE AS avg_session_duration,
    count(DISTINCT user_id) AS unique_users, count(*) AS total_sessions,
    round(avg(100 * bought::INTEGER)::DECIMAL(28, 9), 2)::DOUBLE AS conversion_rate,
    round(avg(earned)::DECIMAL(28, 9), 2)::DOUBLE AS avg_purchase_value
FROM measured_fact GROUP BY ALL HAVING total_sessions > 10
ORDER BY unique_users DESC, device_type, os, browser
