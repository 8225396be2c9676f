-- Churn and days to churn per sign-up month.
-- uses: measured_fact
SELECT date_trunc('month', account_created)::DATE AS cohort_month, count(*) AS total_users,
    count(*) FILTER (churned) AS churned_users,
    round(avg(100 * churned::INTEGER)::DECIMAL(28, 9), 2)::DOUBLE AS churn_rate,
    round(avg(if(churned, account_deleted::DATE - account_created::DATE, NULL))
        ::DECIMAL(28, 9), 2)::DOUBLE AS avg_days_to_churn
FROM measured_fact GROUP BY ALL
ORDER BY cohort_month
