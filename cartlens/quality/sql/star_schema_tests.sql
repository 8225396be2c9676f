-- The failures of the five key tests.
-- uses: duplicate_session_keys
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('dim_user_user_id_unique',
        (SELECT count(*) FROM (SELECT user_id FROM dim_user GROUP BY 1 HAVING count(user_id) > 1))),
    ('dim_user_user_id_not_null', (SELECT count(*) FROM dim_user WHERE user_id IS NULL)),
    ('fact_session_id_unique', (SELECT count(*) FROM duplicate_session_keys)),
    ('fact_session_id_not_null', (SELECT count(*) FROM build_star_schema WHERE session_id IS NULL)),
    ('fact_user_id_in_dim_user',
        (SELECT count(user_id) FROM build_star_schema ANTI JOIN dim_user USING (user_id)))
) AS tests (test_name, failures)
