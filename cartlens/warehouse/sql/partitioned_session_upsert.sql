-- The upserted narrow fact summed up by login day.
-- uses: upsert_sessions
SELECT login_time::DATE AS login_day, count(*) AS row_count, count(DISTINCT session_id) AS sessions,
    count(load_date) AS loaded_rows, max(load_date) AS last_load_date,
    coalesce(sum(price) FILTER (purchase_status = 'completed'), 0)::DOUBLE AS revenue
FROM upsert_sessions GROUP BY ALL
