-- Breaches of the source's invariants, and a summary of the records that hold them.
-- uses: typed_activity
SELECT count(*) AS records, count(*) FILTER (accepted) AS accepted_records,
    count(*) FILTER ((login_time < logout_time) IS NOT TRUE) AS bad_sessions,
    count(*) FILTER ((account_created <= account_updated) IS NOT TRUE) AS bad_histories,
    count(*) FILTER (NOT valid_price) AS bad_prices,
    count(*) FILTER (accepted AND is_active = '1') AS active_users,
    avg(price) FILTER (accepted) AS avg_price
FROM (
    SELECT *,
        login_time < logout_time AND account_created <= account_updated AND price > 0 AS accepted
    FROM typed_activity)
