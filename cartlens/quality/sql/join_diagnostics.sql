-- Row counts before and after the star join.
-- uses: build_star_schema
SELECT (SELECT count(*) FROM user_activity) AS source_rows, count(*) AS total_rows,
    count(DISTINCT staged.user_id) AS distinct_users,
    count(DISTINCT session_id) AS distinct_sessions,
    count(*) - count(dim_user.user_id) AS rows_without_user,
    count(*) - count(dim_product.product_name) AS rows_without_product,
    count(*) - count(dim_platform.user_agent) AS rows_without_platform,
    (SELECT count(*) FROM build_star_schema) AS fact_rows
FROM stage_activity staged
LEFT JOIN dim_user USING (user_id)
LEFT JOIN dim_product USING (product_name)
LEFT JOIN dim_platform USING (user_agent)
