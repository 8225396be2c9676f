-- Every buyer's scores as of 2025-07-01. A value is above a quintile exactly if more values
-- are smaller than it than the quintile's position.
WITH buyers AS (
    SELECT user_id, (DATE '2025-07-01' - max(login_time)::DATE)::INTEGER AS days_since_purchase,
        count(*) AS purchases, coalesce(sum(price), 0)::DOUBLE AS spend
    FROM (
        SELECT user_id, login_time, product_name, max(price) AS price FROM user_activity
        WHERE purchase_status = 'completed' AND login_time <= TIMESTAMP '2025-07-01'
            AND user_id IS NOT NULL AND product_name IS NOT NULL
        GROUP BY ALL)
    GROUP BY user_id),
ranked AS (
    SELECT *, greatest(count(*) OVER () - 1, 1) AS last_position,
        rank() OVER (ORDER BY days_since_purchase) - 1 AS more_recent,
        rank() OVER (ORDER BY purchases) - 1 AS less_frequent,
        rank() OVER (ORDER BY spend) - 1 AS spending_less
    FROM buyers)
SELECT user_id, days_since_purchase, purchases, spend,
    6 - greatest(ceil(5 * more_recent / last_position), 1)::INTEGER AS recency_score,
    greatest(ceil(5 * less_frequent / last_position), 1)::INTEGER AS frequency_score,
    greatest(ceil(5 * spending_less / last_position), 1)::INTEGER AS spend_score
FROM ranked
