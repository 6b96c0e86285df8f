SELECT count(*) AS current_persons FROM (SELECT DISTINCT person_id FROM universe)
