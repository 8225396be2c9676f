-- The user dimension over the history and the rows of each load after the newest stored update.
WITH RECURSIVE eligible AS (
    FROM (FROM user_activity UNION ALL BY NAME FROM activity_loads)
    WHERE user_id IS NOT NULL AND is_active = 'yes'),
marks (load_date, watermark) AS (
    SELECT min(load_date), max(account_updated) FILTER (load_date IS NULL) FROM eligible
    UNION ALL
    SELECT (SELECT min(load_date) FROM eligible e WHERE e.load_date > marks.load_date),
        greatest(watermark,
            (SELECT max(account_updated) FROM eligible e WHERE e.load_date = marks.load_date))
    FROM marks WHERE load_date IS NOT NULL)
SELECT user_id, max(COLUMNS([
    'first_name', 'last_name', 'email', 'date_of_birth', 'address', 'state', 'country', 'company',
    'job_title', 'is_active', 'account_updated']))
FROM eligible LEFT JOIN marks USING (load_date)
WHERE watermark IS NULL OR account_updated > watermark
GROUP BY user_id
