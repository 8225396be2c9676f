-- The first stripped record of every email, in the canonical columns.
-- uses: typed_activity
SELECT row_id, s.user_id,
    'txn_' || s.unstripped_user_id || '_' || strftime(t.login_time, '%Y%m%d%H%M%S') AS transact_id,
    s.first_name, s.last_name, s.email, s.date_of_birth, s.address, s.state,
    'United States' AS country, s.company, s.job_title, s.ip_address,
    CASE s.is_active WHEN '1' THEN 'yes' WHEN '0' THEN 'no' ELSE s.is_active END AS is_active,
    s.login_time, s.logout_time, s.account_created, s.account_updated, s.account_deleted,
    s.session_duration_minutes, s.product_name, s.price, s.purchase_status, s.user_agent
FROM stripped_activity s JOIN typed_activity t USING (row_id)
QUALIFY row_id = min(row_id) OVER (PARTITION BY s.email)
