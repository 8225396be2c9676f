-- The ten users with the most revenue in each state.
-- uses: measured_fact
SELECT state,
    (row_number() OVER (PARTITION BY state ORDER BY sum(price) DESC, user_id))::INTEGER AS place,
    user_id, count(*) AS purchases, sum(price)::DOUBLE AS revenue,
    100 * sum(price)::DOUBLE / nullif(sum(sum(price)) OVER (PARTITION BY state), 0) AS state_share
FROM measured_fact JOIN dim_user USING (user_id)
WHERE bought AND price IS NOT NULL
GROUP BY state, user_id QUALIFY place <= 10
