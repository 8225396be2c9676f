-- Monthly revenue per product, with growth, running total and share.
-- uses: measured_fact
WITH monthly AS (
    SELECT product_name, date_trunc('month', login_time)::DATE AS month_start,
        coalesce(sum(earned), 0) AS amount
    FROM measured_fact WHERE product_name IS NOT NULL AND login_time IS NOT NULL
    GROUP BY ALL)
SELECT m.product_name, m.month_start, m.amount::DOUBLE AS revenue,
    coalesce(p.amount, 0)::DOUBLE AS previous_revenue,
    100 * (m.amount - p.amount)::DOUBLE / nullif(p.amount, 0) AS growth_rate,
    (sum(m.amount) OVER (PARTITION BY m.product_name ORDER BY m.month_start))::DOUBLE
        AS running_revenue,
    100 * m.amount::DOUBLE / nullif(sum(m.amount) OVER (PARTITION BY m.month_start), 0)
        AS month_share
FROM monthly m LEFT JOIN monthly p
    ON p.product_name = m.product_name AND p.month_start = m.month_start - INTERVAL 1 MONTH
