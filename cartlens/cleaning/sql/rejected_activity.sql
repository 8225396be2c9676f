-- The records that cleaning removes, each with the first rule that removes it.
-- uses: typed_activity
SELECT row_id,
    CASE WHEN row_id > first_of_email THEN 'duplicate_email'
        WHEN NOT valid_session THEN 'invalid_session'
        WHEN NOT valid_price THEN 'invalid_price'
        WHEN NOT valid_status THEN 'invalid_status' END AS reason,
    email, nullif(first_of_email, row_id) AS first_row_id
FROM (SELECT *, min(row_id) OVER (PARTITION BY email) AS first_of_email FROM typed_activity)
WHERE reason IS NOT NULL
