-- The session fact with the per-row values that reports add up. Reports cast a mean to nine
-- decimal places before rounding it, which makes a tie exact.
-- uses: build_star_schema
SELECT *,
    (purchase_status = 'completed') IS TRUE AS bought,
    (purchase_status = 'pending') IS TRUE AS carted,
    (session_duration_minutes > 5) IS TRUE AS engaged,
    (is_active = 'no') IS TRUE AS churned,
    if(bought, price, 0) AS earned
FROM build_star_schema
