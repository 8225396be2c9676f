-- Sessions, length, conversion and revenue per hour of the week.
-- uses: measured_fact
SELECT isodow(login_time)::INTEGER AS weekday, hour(login_time)::INTEGER AS hour,
    count(*) AS total_sessions,
    round(avg(session_duration_minutes)::DECIMAL(28, 9), 2)::DOUBLE AS avg_session_duration,
    round(avg(100 * bought::INTEGER)::DECIMAL(28, 9), 2)::DOUBLE AS conversion_rate,
    sum(earned)::DOUBLE AS revenue
FROM measured_fact WHERE login_time IS NOT NULL GROUP BY ALL
