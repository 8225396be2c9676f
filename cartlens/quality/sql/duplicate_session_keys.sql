-- The sessions with several fact rows.
-- uses: build_star_schema
SELECT session_id, login_time, count(*) AS fact_rows, count(DISTINCT product_name) AS products,
    count(DISTINCT purchase_status) AS statuses, count(DISTINCT price) AS prices
FROM build_star_schema GROUP BY ALL HAVING fact_rows > 1
