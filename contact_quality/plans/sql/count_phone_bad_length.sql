SELECT count(*) FILTER (WHERE f_bad_length) AS bad_length_rows FROM flags
