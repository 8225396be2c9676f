-- What keeping only the first record costs for every repeated email.
-- uses: typed_activity
SELECT email, count(*) AS records, count(DISTINCT nullif(user_id, '')) AS accounts,
    min(row_id) AS first_row_id, arg_min(valid, row_id) AS first_is_valid,
    count(*) FILTER (valid AND later) AS valid_records_lost,
    coalesce(sum(price) FILTER (valid AND later AND purchase_status = 'completed'), 0)
        AS revenue_lost
FROM (
    SELECT *, valid_session AND valid_price AND valid_status AS valid,
        row_id > min(row_id) OVER (PARTITION BY email) AS later
    FROM typed_activity)
GROUP BY email HAVING count(*) > 1
