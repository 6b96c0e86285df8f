SELECT count(*) AS current_rows FROM current_universe
