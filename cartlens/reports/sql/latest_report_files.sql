-- The newest properly named file of every report.
WITH versions AS (
    SELECT *, left(file_name, -20) AS report,
        try_strptime(file_name[-19:-5], '%Y%m%d_%H%M%S') AS run_time
    FROM report_files
    WHERE regexp_full_match(file_name, '(?s).+_\d{8}_\d{6}\.csv') AND year(run_time) > 0)
SELECT report, max(run_time) AS run_time, arg_max(file_name, run_time) AS file_name,
    arg_max(content, run_time) AS content, count(*) AS versions, min(run_time) AS first_run_time
FROM versions GROUP BY report
