-- The ten job titles with the most revenue, among those with more than five users.
-- uses: measured_fact
SELECT job_title, count(DISTINCT user_id) AS unique_users,
    round(avg(price)::DECIMAL(28, 9), 2)::DOUBLE AS avg_cart_value,
    count(*) FILTER (bought) AS completed_purchases, sum(earned)::DOUBLE AS total_revenue,
    round(avg(100 * bought::INTEGER)::DECIMAL(28, 9), 2)::DOUBLE AS conversion_rate
FROM measured_fact JOIN dim_user USING (user_id)
GROUP BY ALL HAVING unique_users > 5
ORDER BY total_revenue DESC, job_title LIMIT 10
