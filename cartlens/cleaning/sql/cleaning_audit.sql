-- The raw records that break each cleaning rule, counted independently.
-- uses: typed_activity
SELECT count(*) AS initial_records,
    count(*) - count(DISTINCT [email]) AS duplicate_emails_removed,
    count(*) FILTER (NOT valid_session) AS invalid_sessions_removed,
    count(*) FILTER (price <= 0) AS invalid_prices_removed,
    count(*) FILTER (NOT valid_status) AS invalid_status_removed
FROM typed_activity
