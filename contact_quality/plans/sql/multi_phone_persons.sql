SELECT person_id, count(phone) AS phone_rows FROM universe
GROUP BY person_id HAVING count(phone) > 1
