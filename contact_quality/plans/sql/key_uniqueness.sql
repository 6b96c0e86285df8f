SELECT 'members' AS subject, count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM members)) AS distinct_keys
FROM members
UNION ALL
SELECT 'persons', count(*), (SELECT count(*) FROM (SELECT DISTINCT person_id FROM person_master))
FROM person_master
UNION ALL
SELECT 'latest_days', count(*), (SELECT count(*) FROM (SELECT DISTINCT person_id, day FROM latest_day))
FROM latest_day
