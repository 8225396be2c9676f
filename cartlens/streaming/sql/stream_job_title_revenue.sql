-- The loads by the job title of their user in the dimension.
-- uses: dim_user
SELECT dim_user.user_id IS NOT NULL AS known_user, dim_user.job_title, count(*) AS total_sessions,
    count(*) FILTER (purchase_status = 'completed') AS completed_purchases,
    coalesce(sum(price) FILTER (purchase_status = 'completed'), 0)::DOUBLE AS total_revenue,
    100 * completed_purchases / total_sessions AS conversion_rate
FROM activity_loads LEFT JOIN dim_user USING (user_id)
GROUP BY 1, 2
