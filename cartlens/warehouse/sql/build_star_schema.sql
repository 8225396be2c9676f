-- The session fact: staged rows matched to the dimensions, without repeats.
-- uses: stage_activity, dim_user, dim_product, dim_platform
SELECT DISTINCT session_id, transact_id, login_time, logout_time, session_duration_minutes,
    purchase_status, staged.price, staged.is_active, account_created, account_updated,
    account_deleted, ip_address, dim_user.user_id, first_name, last_name, email,
    dim_product.product_name, price_tier, dim_platform.* EXCLUDE (user_agent)
FROM stage_activity staged
LEFT JOIN dim_user USING (user_id)
LEFT JOIN dim_product USING (product_name)
LEFT JOIN dim_platform USING (user_agent)
