SELECT person_id, substr(day, 1, 4) AS year, count(*) AS versions, count(DISTINCT phone) AS distinct_phones
FROM versions WHERE day IS NOT NULL
GROUP BY person_id, substr(day, 1, 4)
HAVING count(DISTINCT phone) >= 3
