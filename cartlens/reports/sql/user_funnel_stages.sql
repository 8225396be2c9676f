-- Stage counts and revenue per fact user.
-- uses: measured_fact
SELECT user_id, count(*) AS total_visits, count(*) FILTER (engaged) AS engaged_sessions,
    count(*) FILTER (carted) AS cart_additions, count(*) FILTER (bought) AS purchases,
    sum(earned)::DOUBLE AS revenue
FROM measured_fact GROUP BY ALL
