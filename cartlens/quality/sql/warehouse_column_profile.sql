-- Nulls, distinct values and the most frequent value of each text column.
WITH texts AS (
    SELECT coalesce(list(COLUMNS(* EXCLUDE (
        date_of_birth, login_time, logout_time, account_created, account_updated, account_deleted,
        session_duration_minutes, price))), [])
    FROM user_activity),
per_column AS (UNPIVOT texts ON COLUMNS(*) INTO NAME column_name VALUE cells),
commonest AS (
    SELECT column_name, cell, count(*) AS n
    FROM (SELECT column_name, unnest(cells) AS cell FROM per_column) WHERE cell IS NOT NULL
    GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) = 1)
SELECT column_name, len(cells) AS row_count, len(cells) - list_count(cells) AS null_count,
    list_unique(cells)::BIGINT AS distinct_count, cell AS top_value, coalesce(n, 0) AS top_count
FROM per_column LEFT JOIN commonest USING (column_name)
