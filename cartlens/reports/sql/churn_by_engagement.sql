-- Churn per band of session length.
-- uses: measured_fact
SELECT CASE WHEN session_duration_minutes > 120 THEN 'High (>2 hours)'
        WHEN session_duration_minutes > 60 THEN 'Medium (1-2 hours)'
        WHEN session_duration_minutes > 30 THEN 'Low (30-60 mins)'
        WHEN session_duration_minutes > 0 THEN 'Very Low (<30 mins)' END AS engagement_level,
    count(*) AS total_users, count(*) FILTER (churned) AS churned_users,
    round(avg(100 * churned::INTEGER)::DECIMAL(28, 9), 2)::DOUBLE AS churn_rate,
    round(avg(session_duration_minutes)::DECIMAL(28, 9), 2)::DOUBLE AS avg_session_duration
FROM measured_fact GROUP BY ALL
