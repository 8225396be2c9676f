-- The typed times and numbers of each record, and how many filled ones could not be read.
-- uses: typed_activity
SELECT row_id, t.date_of_birth, t.login_time, t.logout_time, t.account_created,
    t.account_updated, t.account_deleted, t.session_duration_minutes, t.price,
    list_count(list_filter([
        s.date_of_birth <> '' AND t.date_of_birth IS NULL,
        s.login_time <> '' AND t.login_time IS NULL,
        s.logout_time <> '' AND t.logout_time IS NULL,
        s.account_created <> '' AND t.account_created IS NULL,
        s.account_updated <> '' AND t.account_updated IS NULL,
        s.account_deleted <> '' AND t.account_deleted IS NULL,
        s.session_duration_minutes <> '' AND t.session_duration_minutes IS NULL,
        s.price <> '' AND t.price IS NULL], lambda lost: lost))::INTEGER AS unreadable_fields
FROM typed_activity t JOIN stripped_activity s USING (row_id)
