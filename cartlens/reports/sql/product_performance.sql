-- Views, purchases, revenue and conversion per product.
-- uses: measured_fact
SELECT product_name, count(*) AS total_views, count(*) FILTER (bought) AS completed_purchases,
    round(avg(earned)::DECIMAL(28, 9), 2)::DOUBLE AS avg_purchase_value,
    sum(earned)::DOUBLE AS total_revenue,
    round(avg(100 * bought::INTEGER)::DECIMAL(28, 9), 2)::DOUBLE AS conversion_rate
FROM measured_fact GROUP BY ALL
ORDER BY total_revenue DESC, product_name
