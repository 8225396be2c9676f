-- Stage totals, rates and per-user means.
-- uses: user_funnel_stages
SELECT users AS total_users, visits AS total_visits, engaged AS engaged_sessions,
    carts AS cart_additions, bought AS completed_purchases,
    round(earned::DECIMAL(28, 9), 2)::DOUBLE AS total_revenue,
    round((100 * engaged / nullif(visits, 0))::DECIMAL(28, 9), 2)::DOUBLE
        AS visit_to_engagement_rate,
    round((100 * carts / nullif(engaged, 0))::DECIMAL(28, 9), 2)::DOUBLE AS engagement_to_cart_rate,
    round((100 * bought / nullif(carts, 0))::DECIMAL(28, 9), 2)::DOUBLE AS cart_to_purchase_rate,
    round((100 * bought / nullif(visits, 0))::DECIMAL(28, 9), 2)::DOUBLE AS overall_conversion_rate,
    round((visits / groups)::DECIMAL(28, 9), 2)::DOUBLE AS avg_visits_per_user,
    round((engaged / groups)::DECIMAL(28, 9), 2)::DOUBLE AS avg_engaged_sessions_per_user,
    round((carts / groups)::DECIMAL(28, 9), 2)::DOUBLE AS avg_cart_adds_per_user,
    round((bought / groups)::DECIMAL(28, 9), 2)::DOUBLE AS avg_purchases_per_user,
    round(order_value::DECIMAL(28, 9), 2)::DOUBLE AS avg_order_value
FROM (
    SELECT count(user_id) AS users, count(*) AS groups, sum(total_visits)::BIGINT AS visits,
        sum(engaged_sessions)::BIGINT AS engaged, sum(cart_additions)::BIGINT AS carts,
        sum(purchases)::BIGINT AS bought, sum(revenue) AS earned,
        avg(if(purchases = 0, 0, revenue / purchases)) AS order_value
    FROM user_funnel_stages)
