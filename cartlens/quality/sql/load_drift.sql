-- The total variation distance between each load and the history, as one minus their overlap.
WITH features AS (
    SELECT load_date, purchase_status, is_active, product_name, state, device_type, os, browser,
        ((price >= 500)::INTEGER + (price >= 1000)::INTEGER + (price >= 2500)::INTEGER)::TEXT
            AS price_tier,
        CASE WHEN session_duration_minutes > 120 THEN 'High'
            WHEN session_duration_minutes > 60 THEN 'Medium'
            WHEN session_duration_minutes > 30 THEN 'Low'
            WHEN session_duration_minutes > 0 THEN 'Very Low' END AS engagement_level
    FROM (FROM user_activity UNION ALL BY NAME FROM activity_loads)),
shares AS (
    SELECT load_date, feature, value,
        (sum(count(*)) OVER (PARTITION BY load_date, feature))::BIGINT AS total,
        count(*) / total AS share
    FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (load_date))))
    GROUP BY 1, 2, 3)
SELECT load.load_date, load.feature, load.total AS load_rows,
    1 - sum(least(load.share, coalesce(history.share, 0))) AS distance,
    count(*) - count(history.share) AS new_values
FROM shares load LEFT JOIN (FROM shares WHERE load_date IS NULL) history
    ON history.feature = load.feature AND history.value IS NOT DISTINCT FROM load.value
WHERE load.load_date IS NOT NULL
GROUP BY 1, 2, 3
