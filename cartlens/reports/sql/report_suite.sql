-- The name, header, size and revenue of the ten reports saved for 2025-07-01 00:00:00.
-- uses: lifecycle_report, product_performance, platform_behavior, job_title_impact
-- uses: hourly_engagement, churn_by_cohort, churn_by_price, session_detail
-- uses: funnel_overall, funnel_by_product
SELECT report, report || '_20250701_000000.csv' AS saved_as, header, row_count, revenue
FROM (
    SELECT 'lifecycle_analysis', count(*), NULL,
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM lifecycle_report))
    FROM lifecycle_report
    UNION ALL
    SELECT 'purchase_analysis', count(*), coalesce(sum(total_revenue), 0),
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM product_performance))
    FROM product_performance
    UNION ALL
    SELECT 'demographics_analysis', count(*), NULL,
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM platform_behavior))
    FROM platform_behavior
    UNION ALL
    SELECT 'business_analysis', count(*), coalesce(sum(total_revenue), 0),
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM job_title_impact))
    FROM job_title_impact
    UNION ALL
    SELECT 'engagement_analysis', count(*), coalesce(sum(revenue), 0),
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM hourly_engagement))
    FROM hourly_engagement
    UNION ALL
    SELECT 'churn_analysis_time_based_churn', count(*), NULL,
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM churn_by_cohort))
    FROM churn_by_cohort
    UNION ALL
    SELECT 'churn_analysis_price_based_churn', count(*), NULL,
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM churn_by_price))
    FROM churn_by_price
    UNION ALL
    SELECT 'session_analysis', count(*), NULL,
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE
            SELECT * EXCLUDE (session_duration_minutes) FROM session_detail))
    FROM session_detail
    UNION ALL
    SELECT 'funnel_analysis_overall_funnel', count(*), coalesce(sum(total_revenue), 0),
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM funnel_overall))
    FROM funnel_overall
    UNION ALL
    SELECT 'funnel_analysis_product_breakdown', count(*), NULL,
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM funnel_by_product))
    FROM funnel_by_product
) AS saved (report, row_count, revenue, header)
