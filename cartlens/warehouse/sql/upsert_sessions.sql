-- For every session, the distinct rows of the last load that holds it, or else of the history.
-- uses: narrow_activity
SELECT DISTINCT * FROM narrow_activity
QUALIFY load_date IS NOT DISTINCT FROM max(load_date) OVER (PARTITION BY session_id)
