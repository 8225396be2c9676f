-- Each day's sessions against the 28 days before it, empty days included.
WITH daily AS (
    SELECT day::DATE AS activity_day, count(login_time) AS sessions
    FROM (
        SELECT unnest(generate_series(min(login_time)::DATE, max(login_time), INTERVAL 1 DAY))
            AS day
        FROM user_activity)
    LEFT JOIN user_activity ON date_trunc('day', login_time) = day
    GROUP BY day)
SELECT activity_day, sessions, list_avg(history) AS expected, list_stddev_pop(history) AS deviation,
    (sessions - expected) / nullif(deviation, 0) AS z_score,
    abs(sessions - expected) > 3 * deviation AS is_anomaly
FROM (
    SELECT *, list(sessions) OVER (
        ORDER BY activity_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS history
    FROM daily)
WHERE len(history) = 28
