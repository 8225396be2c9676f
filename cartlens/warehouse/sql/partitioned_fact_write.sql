-- The session fact summed up by login day.
-- uses: build_star_schema
SELECT login_time::DATE AS login_day, count(*) AS row_count,
    count(DISTINCT user_id) AS unique_users,
    min(login_time) AS first_login, max(login_time) AS last_login,
    coalesce(sum(price) FILTER (purchase_status = 'completed'), 0)::DOUBLE AS revenue
FROM build_star_schema GROUP BY ALL
