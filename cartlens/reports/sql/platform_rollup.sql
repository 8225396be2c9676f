-- Subtotals of platform churn at every depth.
-- uses: churn_by_platform
SELECT (3 - grouping(device_type) - grouping(os) - grouping(browser))::INTEGER AS depth,
    device_type, os, browser,
    sum(total_users)::BIGINT AS total_users, sum(churned_users)::BIGINT AS churned_users,
    round((100 * sum(churned_users) / sum(total_users))::DECIMAL(28, 9), 2)::DOUBLE AS churn_rate
FROM churn_by_platform GROUP BY ROLLUP (device_type, os, browser) HAVING count(*) > 0
