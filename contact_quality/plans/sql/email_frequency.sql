SELECT person_id, email_local || email_domain AS address, count(*) AS Contador
FROM universe GROUP BY person_id, email_local || email_domain
