SELECT count(*) FILTER (WHERE f_digit_run) AS digit_run_rows FROM flags
