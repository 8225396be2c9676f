-- The fate of each load's rows under the incremental load.
-- uses: watermarked_activity
SELECT load_date, watermark, count(*) AS load_rows,
    count(*) FILTER (fate = 'accepted') AS accepted_rows,
    count(*) FILTER (fate = 'no login') AS no_login_rows,
    count(*) FILTER (fate = 'known') AS known_session_rows,
    count(*) FILTER (fate = 'lost') AS lost_rows,
    min(login_time) FILTER (fate = 'lost') AS oldest_lost_login
FROM (
    SELECT *, CASE WHEN accepted THEN 'accepted'
        WHEN login_time IS NULL THEN 'no login'
        WHEN EXISTS (
            FROM watermarked_activity earlier
            WHERE earlier.accepted AND earlier.session_id = loaded.session_id
                AND (earlier.load_date IS NULL OR earlier.load_date < loaded.load_date))
            THEN 'known'
        ELSE 'lost' END AS fate
    FROM watermarked_activity loaded WHERE load_date IS NOT NULL)
GROUP BY ALL
