#, usable AS (
  SELECT person_id, day, seq, phone FROM versions
  WHERE regexp_full_match(phone, '[0-9]{10}')
    AND NOT regexp_matches(phone, '0{5}|1{5}|2{5}|3{5}|4{5}|5{5}|6{5}|7{5}|8{5}|9{5}')
    AND NOT regexp_matches(phone, '(0123456|1234567|2345678|3456789|4567890)[0-9]')
),
needy AS (
  SELECT DISTINCT person_id FROM universe u
  WHERE NOT EXISTS (SELECT 1 FROM universe g JOIN usable x ON g.phone = x.phone
                    WHERE g.person_id = u.person_id)
),
wrong AS (
  SELECT person_id, trim(prefix, ' ') || trim(line, ' ') AS phone FROM phone_history
  WHERE contact_outcome = 'wrong_number'
),
from_history AS (
  SELECT person_id, phone, row_number() OVER (PARTITION BY person_id ORDER BY day DESC, seq DESC, phone) AS place
  FROM usable WHERE day IS NOT NULL AND seq IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM wrong w WHERE w.person_id = usable.person_id AND w.phone = usable.phone)
),
listed AS (
  SELECT CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+([.][0-9]*)?')
              THEN TRY_CAST(regexp_extract(fields[1], '^([+-]?[0-9]+)', 1) AS INTEGER) END AS customer_id,
         trim(fields[7], ' ') AS phone
  FROM retail_tokens
),
from_retail AS (
  SELECT n.person_id, min(l.phone) AS phone
  FROM needy n JOIN (SELECT DISTINCT person_id, person_key FROM persons) p ON n.person_id = p.person_id
  JOIN listed l ON l.customer_id = p.person_key
  WHERE regexp_full_match(l.phone, '[0-9]{10}')
    AND NOT regexp_matches(l.phone, '0{5}|1{5}|2{5}|3{5}|4{5}|5{5}|6{5}|7{5}|8{5}|9{5}')
    AND NOT regexp_matches(l.phone, '(0123456|1234567|2345678|3456789|4567890)[0-9]')
    AND NOT EXISTS (SELECT 1 FROM wrong w WHERE w.person_id = n.person_id AND w.phone = l.phone)
  GROUP BY n.person_id
)
SELECT n.person_id, coalesce(h.phone, r.phone) AS proposed_phone,
       CASE WHEN h.phone IS NOT NULL THEN 'history' WHEN r.phone IS NOT NULL THEN 'retail' ELSE 'none' END AS source
FROM needy n LEFT JOIN (SELECT * FROM from_history WHERE place = 1) h ON n.person_id = h.person_id
LEFT JOIN from_retail r ON n.person_id = r.person_id
