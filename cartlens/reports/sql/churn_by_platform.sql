-- Churn of the platforms with at least six rows.
-- uses: measured_fact
SELECT device_type, os, browser, count(*) AS total_users,
    count(*) FILTER (churned) AS churned_users,
    round(avg(100 * churned::INTEGER)::DECIMAL(28, 9), 2)::DOUBLE AS churn_rate,
    round(avg(session_duration_minutes)::DECIMAL(28, 9), 2)::DOUBLE AS avg_session_duration
FROM measured_fact GROUP BY ALL HAVING total_users >= 6
ORDER BY churn_rate DESC, device_type, os, browser
