-- The narrow fact when each load brings only rows after the newest stored login.
-- uses: watermarked_activity
SELECT DISTINCT * EXCLUDE (watermark, accepted) FROM watermarked_activity WHERE accepted
QUALIFY load_date IS NOT DISTINCT FROM max(load_date) OVER (PARTITION BY session_id)
