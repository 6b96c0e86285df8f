#, addressed AS (
  SELECT person_id, created_at,
         CASE WHEN email_local IS NOT NULL AND email_domain IS NOT NULL
              THEN email_local || '@' || email_domain END AS address
  FROM person_master
),
latest AS (
  SELECT person_id, max(created_at) AS created_at FROM addressed WHERE address IS NOT NULL GROUP BY person_id
),
latest_address AS (
  SELECT a.person_id, max(a.address) AS address
  FROM addressed a JOIN latest l ON a.person_id = l.person_id AND a.created_at = l.created_at
  WHERE a.address IS NOT NULL
  GROUP BY a.person_id
)
SELECT s.person_id, s.versions, s.addresses, la.address AS latest_address
FROM (
  SELECT person_id, count(*) AS versions, count(DISTINCT address) AS addresses
  FROM addressed GROUP BY person_id HAVING count(DISTINCT address) >= 2
) s
LEFT JOIN latest_address la ON la.person_id = s.person_id
