SELECT m.customer_id, m.portfolio, m.active_flag,
       CASE WHEN m.customer_id IS NULL THEN 'bad_id' ELSE 'unknown_person' END AS reason
FROM members m
WHERE NOT EXISTS (SELECT 1 FROM persons p WHERE p.person_key = m.customer_id)
