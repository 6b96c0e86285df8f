#, day_seq AS (
  SELECT person_id, day, max(seq) AS seq FROM versions WHERE day IS NOT NULL GROUP BY person_id, day
),
held AS (
  SELECT DISTINCT v.person_id, v.day, v.phone
  FROM versions v JOIN day_seq s
    ON v.person_id IS NOT DISTINCT FROM s.person_id AND v.day = s.day AND v.seq = s.seq
),
starts AS (
  SELECT h.* FROM held h
  WHERE NOT EXISTS (
    SELECT 1 FROM held b
    WHERE b.person_id IS NOT DISTINCT FROM h.person_id AND b.phone IS NOT DISTINCT FROM h.phone
      AND b.day = (SELECT max(d.day) FROM day_seq d
                   WHERE d.person_id IS NOT DISTINCT FROM h.person_id AND d.day < h.day))
)
SELECT s.person_id, s.phone, s.day AS valid_from,
       (SELECT min(d.day) FROM day_seq d
        WHERE d.person_id IS NOT DISTINCT FROM s.person_id AND d.day > s.day
          AND NOT EXISTS (SELECT 1 FROM held h WHERE h.day = d.day
                            AND h.person_id IS NOT DISTINCT FROM s.person_id
                            AND h.phone IS NOT DISTINCT FROM s.phone)) AS valid_to
FROM starts s
