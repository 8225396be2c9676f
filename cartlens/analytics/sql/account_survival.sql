-- The Kaplan-Meier curve of each sign-up year as of 2025-07-01.
WITH accounts AS (
    SELECT year(min(account_created))::INTEGER AS signup_year,
        (max(account_deleted)::DATE <= DATE '2025-07-01') IS TRUE AS ended,
        (if(ended, max(account_deleted)::DATE, DATE '2025-07-01')
            - min(account_created)::DATE)::INTEGER AS lifetime_days
    FROM user_activity WHERE user_id IS NOT NULL GROUP BY user_id),
steps AS (
    SELECT signup_year, lifetime_days,
        (sum(count(*)) OVER (PARTITION BY signup_year ORDER BY lifetime_days DESC))::BIGINT
            AS at_risk,
        count(*) FILTER (ended) AS churned, count(*) FILTER (NOT ended) AS censored
    FROM accounts WHERE lifetime_days >= 0 GROUP BY 1, 2)
SELECT *,
    product(1 - churned / at_risk) OVER (PARTITION BY signup_year ORDER BY lifetime_days)
        AS survival
FROM steps
