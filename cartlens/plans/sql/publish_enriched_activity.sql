-- The cleaned rows with their five analysis fields.
-- uses: cleaned_activity
SELECT * EXCLUDE (edges),
    strftime(account_created, '%Y-%m') AS cohort_date,
    coalesce(login_time::DATE - account_created::DATE
        - (login_time::TIME < account_created::TIME)::INTEGER, 0) AS user_age_days,
    CASE WHEN session_duration_minutes > 120 THEN 'High'
        WHEN session_duration_minutes > 60 THEN 'Medium'
        WHEN session_duration_minutes > 30 THEN 'Low'
        WHEN session_duration_minutes > 0 THEN 'Very Low' END AS engagement_level,
    CASE WHEN list_unique(edges) < 5 THEN 'Standard'
        WHEN price <= edges[2] THEN 'Budget'
        WHEN price <= edges[3] THEN 'Standard'
        WHEN price <= edges[4] THEN 'Premium'
        ELSE 'Luxury' END AS price_tier,
    if(user_id IS NULL, 0, sum(price) OVER (PARTITION BY user_id)) AS customer_lifetime_value
FROM (
    SELECT *, quantile_cont(price, [0, 0.25, 0.5, 0.75, 1]) OVER () AS edges
    FROM cleaned_activity)
