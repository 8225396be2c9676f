-- Every login hour over the distinct rows.
SELECT date_trunc('hour', login_time) AS hour_start, count(*) AS total_sessions,
    count(DISTINCT user_id) AS unique_users, avg(session_duration_minutes) AS avg_session_duration,
    count(*) FILTER (purchase_status = 'completed') AS completed_purchases,
    coalesce(sum(price) FILTER (purchase_status = 'completed'), 0)::DOUBLE AS revenue
FROM (SELECT DISTINCT * FROM user_activity) WHERE login_time IS NOT NULL
GROUP BY ALL
