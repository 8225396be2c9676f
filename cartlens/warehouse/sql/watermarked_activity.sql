-- Every narrow row with the newest login stored before its load, found load by load.
-- uses: narrow_activity
WITH RECURSIVE marks (load_date, watermark) AS (
    SELECT (SELECT min(load_date) FROM activity_loads), (SELECT max(login_time) FROM user_activity)
    UNION ALL
    SELECT (SELECT min(load_date) FROM activity_loads l WHERE l.load_date > marks.load_date),
        greatest(watermark,
            (SELECT max(login_time) FROM activity_loads l WHERE l.load_date = marks.load_date))
    FROM marks WHERE load_date IS NOT NULL)
SELECT *, watermark IS NULL OR (login_time > watermark) IS TRUE AS accepted
FROM narrow_activity LEFT JOIN marks USING (load_date)
