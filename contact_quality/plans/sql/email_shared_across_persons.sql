SELECT lower(trim(email_local, ' ')) || '@' || lower(trim(email_domain, ' ')) AS address,
       count(DISTINCT person_id) AS persons, count(*) AS rows
FROM universe
WHERE email_local IS NOT NULL AND email_domain IS NOT NULL AND email_local <> '' AND email_domain <> ''
GROUP BY 1 HAVING count(DISTINCT person_id) >= 2
