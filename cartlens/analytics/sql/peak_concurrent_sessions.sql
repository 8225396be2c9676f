-- Each day's peak, by counting the open sessions at every moment at which one opens.
WITH sessions AS (
    SELECT DISTINCT user_id, login_time, logout_time
    FROM user_activity WHERE login_time < logout_time),
per_day AS (
    SELECT *, unnest(range(date_trunc('day', login_time), logout_time, INTERVAL 1 DAY)) AS day
    FROM sessions),
levels AS (
    SELECT day, moment, count(*) AS open_that_day,
        count(*) FILTER (login_time <= moment AND moment < logout_time) AS open_then
    FROM (SELECT DISTINCT day, greatest(day, login_time) AS moment FROM per_day)
    JOIN per_day USING (day)
    GROUP BY ALL)
SELECT day::DATE AS activity_day, open_that_day AS open_sessions, open_then AS peak_sessions,
    moment AS peak_time
FROM levels QUALIFY row_number() OVER (PARTITION BY day ORDER BY open_then DESC, moment) = 1
