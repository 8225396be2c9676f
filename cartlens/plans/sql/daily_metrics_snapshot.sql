-- The audit and the headline figures of the profile, once for each of the two run dates.
-- uses: cleaning_audit, cleaned_activity
SELECT unnest([DATE '2025-06-30', DATE '2025-07-01']) AS run_date, *,
    (SELECT count(price) FROM cleaned_activity) AS cleaned_records,
    (SELECT avg(price) FROM cleaned_activity) AS mean_price,
    (SELECT quantile_cont(price, 0.5) FROM cleaned_activity) AS median_price,
    (SELECT avg(session_duration_minutes) FROM cleaned_activity) AS mean_session_minutes
FROM cleaning_audit
