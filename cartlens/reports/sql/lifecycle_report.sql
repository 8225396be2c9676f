-- Active and churned shares, and the mean lifetime as of 2025-07-01.
-- uses: measured_fact
SELECT count(*) AS total_accounts,
    count(*) FILTER (is_active = 'yes') AS active_accounts,
    round((100 * active_accounts / nullif(total_accounts, 0))::DECIMAL(28, 9), 2)::DOUBLE
        AS active_percentage,
    count(account_deleted) AS churned_accounts,
    round((100 * churned_accounts / nullif(total_accounts, 0))::DECIMAL(28, 9), 2)::DOUBLE
        AS churn_rate,
    round(avg(coalesce(account_deleted::DATE, DATE '2025-07-01') - account_created::DATE)
        ::DECIMAL(28, 9), 2)::DOUBLE AS avg_account_lifetime_days
FROM measured_fact
