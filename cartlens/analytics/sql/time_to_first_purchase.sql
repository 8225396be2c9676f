-- How soon the users of each sign-up month first buy.
WITH users AS (
    SELECT created, min(epoch_us(login_time) - epoch_us(created))
        FILTER (purchase_status = 'completed' AND login_time >= created) / 86400e6 AS days
    FROM (SELECT *, min(account_created) OVER (PARTITION BY user_id) AS created FROM user_activity)
    WHERE user_id IS NOT NULL AND created IS NOT NULL
    GROUP BY user_id, created)
SELECT date_trunc('month', created)::DATE AS cohort_month, count(*) AS users,
    count(*) FILTER (days <= 1) AS buyers_1d, count(*) FILTER (days <= 7) AS buyers_7d,
    count(*) FILTER (days <= 30) AS buyers_30d, count(days) AS buyers,
    avg(days) AS avg_days_to_purchase
FROM users GROUP BY ALL
