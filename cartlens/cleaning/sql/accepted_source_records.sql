-- The records that hold the invariants of their source.
-- uses: typed_activity
SELECT row_id, login_time, logout_time, account_created, account_updated, price
FROM typed_activity
WHERE login_time < logout_time AND account_created <= account_updated AND price > 0
