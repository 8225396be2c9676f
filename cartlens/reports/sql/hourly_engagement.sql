-- The 24 calendar hours with the most sessions.
-- uses: measured_fact
SELECT date_trunc('hour', login_time) AS hour_of_day, count(*) AS total_sessions,
    count(DISTINCT user_id) AS unique_users,
    round(avg(session_duration_minutes)::DECIMAL(28, 9), 2)::DOUBLE AS avg_session_duration,
    count(*) FILTER (bought) AS completed_purchases, sum(earned)::DOUBLE AS revenue
FROM measured_fact GROUP BY ALL
ORDER BY total_sessions DESC, hour_of_day LIMIT 24
