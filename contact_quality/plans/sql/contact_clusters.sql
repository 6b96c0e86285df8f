#, nodes AS (
  SELECT DISTINCT person_id FROM person_master
),
links AS (
  SELECT DISTINCT c.person_id, 'T:' || c.phone AS key
  FROM current_phone c JOIN nodes n ON c.person_id = n.person_id
  WHERE c.phone IS NOT NULL
  UNION
  SELECT DISTINCT person_id,
         'E:' || lower(trim(email_local, ' ')) || '@' || lower(trim(email_domain, ' ')) AS key
  FROM person_master
  WHERE email_local IS NOT NULL AND email_domain IS NOT NULL AND email_local <> '' AND email_domain <> ''
),
pairs AS (
  SELECT DISTINCT a.person_id AS src, b.person_id AS dst FROM links a JOIN links b ON a.key = b.key
  UNION
  SELECT person_id, person_id FROM nodes
),
reach AS (
  SELECT src, dst FROM pairs
  UNION
  SELECT r.src, p.dst FROM reach r JOIN pairs p ON r.dst = p.src
)
SELECT src AS person_id, min(dst) AS cluster_id, count(DISTINCT dst) AS cluster_size
FROM reach GROUP BY src
