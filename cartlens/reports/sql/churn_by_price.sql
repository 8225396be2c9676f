-- Churn per price band.
-- uses: measured_fact
SELECT CASE WHEN price < 500 THEN 'Low (<$500)'
        WHEN price <= 1000 THEN 'Medium ($500-$1000)'
        WHEN price >= 1001 AND price <= 2500 THEN 'High ($1001-$2500)'
        ELSE 'Premium (>$2500)' END AS price_tier,
    count(*) AS total_users, count(*) FILTER (churned) AS churned_users,
    round(avg(100 * churned::INTEGER)::DECIMAL(28, 9), 2)::DOUBLE AS churn_rate,
    round(avg(price)::DECIMAL(28, 9), 2)::DOUBLE AS avg_price
FROM measured_fact GROUP BY 1
ORDER BY avg_price, 1
