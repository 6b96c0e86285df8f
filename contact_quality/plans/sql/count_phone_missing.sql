SELECT count(*) FILTER (WHERE f_missing) AS missing_rows FROM flags
