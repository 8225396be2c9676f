-- The sums of the detailed reports beside the totals of the one-row reports.
-- uses: product_performance, funnel_overall, funnel_by_product, churn_by_cohort, lifecycle_report
SELECT check_name, coalesce(detail, 0)::DOUBLE AS left_value,
    coalesce(total, 0)::DOUBLE AS right_value, abs(left_value - right_value) < 0.005 AS agrees
FROM (VALUES
    ('visits', (SELECT sum(total_views) FROM product_performance),
        (SELECT total_visits FROM funnel_overall)),
    ('revenue', (SELECT sum(total_revenue) FROM product_performance),
        (SELECT total_revenue FROM funnel_overall)),
    ('carts', (SELECT sum(cart_adds) FROM funnel_by_product),
        (SELECT cart_additions FROM funnel_overall)),
    ('purchases', (SELECT sum(purchases) FROM funnel_by_product),
        (SELECT completed_purchases FROM funnel_overall)),
    ('accounts', (SELECT sum(total_users) FROM churn_by_cohort),
        (SELECT total_accounts FROM lifecycle_report)),
    ('churned', (SELECT sum(churned_users) FROM churn_by_cohort),
        (SELECT churned_accounts FROM lifecycle_report))) AS checks (check_name, detail, total)
