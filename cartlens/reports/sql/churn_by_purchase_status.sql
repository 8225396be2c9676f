-- Churn per stored purchase status.
-- uses: measured_fact
SELECT purchase_status, count(*) AS total_users, count(*) FILTER (churned) AS churned_users,
    round(avg(100 * churned::INTEGER)::DECIMAL(28, 9), 2)::DOUBLE AS churn_rate,
    round(avg(price)::DECIMAL(28, 9), 2)::DOUBLE AS avg_price,
    round(avg(session_duration_minutes)::DECIMAL(28, 9), 2)::DOUBLE AS avg_session_duration
FROM measured_fact GROUP BY ALL
ORDER BY churn_rate DESC, purchase_status
