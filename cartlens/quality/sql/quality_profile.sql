-- Nulls, statistics and devices of the cleaned rows.
-- uses: cleaned_activity
WITH nulls AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (row_id))) FROM cleaned_activity),
numbers AS (
    SELECT 'price_stats' AS metric, list(price) AS xs FROM cleaned_activity
    UNION ALL
    SELECT 'session_duration_stats', list(session_duration_minutes) FROM cleaned_activity)
SELECT 'null_count' AS metric, item, value::DOUBLE AS value
FROM (UNPIVOT nulls ON COLUMNS(*) INTO NAME item VALUE value)
UNION ALL
SELECT metric, unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']),
    unnest([coalesce(list_count(xs), 0), list_avg(xs), list_stddev_samp(xs), list_min(xs),
        list_aggregate(xs, 'quantile_cont', 0.25), list_aggregate(xs, 'quantile_cont', 0.5),
        list_aggregate(xs, 'quantile_cont', 0.75), list_max(xs)])
FROM numbers
UNION ALL
SELECT 'device_type_distribution', device_type, count(*) FROM cleaned_activity GROUP BY device_type
