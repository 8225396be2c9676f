-- The first 50 valid sessions of active users.
-- uses: measured_fact
SELECT coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '') AS full_name,
    u.email, state, login_time, logout_time,
    epoch_us(logout_time) - epoch_us(login_time) AS session_duration,
    (session_duration + 180_000_000) // 360_000_000 / 10 AS session_duration_hours,
    session_duration / 60e6 AS session_duration_minutes
FROM measured_fact JOIN dim_user u USING (user_id)
WHERE login_time <= logout_time
ORDER BY state, u.email, login_time, logout_time, full_name LIMIT 50
