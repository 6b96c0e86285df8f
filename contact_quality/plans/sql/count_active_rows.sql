SELECT count(*) FILTER (WHERE active_flag = 1) AS active_rows FROM universe
