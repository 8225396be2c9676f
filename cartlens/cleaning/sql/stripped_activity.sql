-- Raw records with empty fields as null and all other text without outer white space.
SELECT row_id,
    nullif(user_id, '') AS unstripped_user_id,
    regexp_replace(
        nullif(COLUMNS(* EXCLUDE (row_id)), ''),
        '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
FROM activity_raw
