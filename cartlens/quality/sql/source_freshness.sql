-- Size and age of both sources as of 2025-07-01.
SELECT source_name, count(present) AS row_count,
    count(present) - count(account_updated) AS undated_rows,
    count(*) FILTER (account_updated > TIMESTAMP '2025-07-01') AS future_rows,
    max(account_updated) AS max_loaded_at,
    floor((epoch_us(TIMESTAMP '2025-07-01') - epoch_us(max_loaded_at)) * 0.000001)::BIGINT
        AS age_seconds
FROM (VALUES ('user_activity'), ('activity_loads')) AS sources (source_name)
LEFT JOIN (
    SELECT 'user_activity' AS source_name, true AS present, account_updated FROM user_activity
    UNION ALL
    SELECT 'activity_loads', true, account_updated FROM activity_loads) USING (source_name)
GROUP BY source_name
