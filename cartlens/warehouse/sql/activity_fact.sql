-- The narrow fact before any load.
-- uses: narrow_activity
SELECT * FROM narrow_activity WHERE load_date IS NULL
