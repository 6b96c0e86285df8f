#, repeated AS (
  SELECT person_id, email_local || email_domain AS address FROM universe
  GROUP BY person_id, email_local || email_domain HAVING count(*) >= 2
),
all_flags AS (
  SELECT f.*,
         f.phone IN (SELECT phone FROM phone_counts WHERE phone_count >= 2) AS f_shared_raw,
         lower(trim(string_split(f.email_domain, '.')[2], ' ')) IN (SELECT label FROM accepted) AS f_accepted_raw,
         EXISTS (SELECT 1 FROM repeated r WHERE r.person_id = f.person_id
                 AND r.address IS NOT DISTINCT FROM f.email_local || f.email_domain) AS f_repeated
  FROM flags f
),
final_flags AS (
  SELECT *, coalesce(f_shared_raw, false) AS f_shared, NOT coalesce(f_accepted_raw, false) AS f_bad_domain
  FROM all_flags
),
numbered AS (SELECT row_number() OVER () AS row_id, * FROM final_flags),
rule_rows AS (
  SELECT 'K.BMX.PE.00005.O.002' AS rule, row_id, active_flag FROM numbered WHERE f_missing
  UNION ALL
  SELECT 'K.BMX.PE.00005.O.003' AS rule, row_id, active_flag FROM numbered WHERE f_bad_length
  UNION ALL
  SELECT 'K.BMX.PE.00005.O.004' AS rule, row_id, active_flag FROM numbered WHERE f_digit_run
  UNION ALL
  SELECT 'K.BMX.PE.00005.O.006' AS rule, row_id, active_flag FROM numbered WHERE f_sequence
  UNION ALL
  SELECT 'K.BMX.PE.00005.O.007' AS rule, row_id, active_flag FROM numbered WHERE f_shared
  UNION ALL
  SELECT 'K.BMX.PE.00006.O.002' AS rule, row_id, active_flag FROM numbered WHERE f_email_missing
  UNION ALL
  SELECT 'K.BMX.PE.00006.O.003' AS rule, row_id, active_flag FROM numbered WHERE f_bad_domain
  UNION ALL
  SELECT 'K.BMX.PE.00006.O.004' AS rule, row_id, active_flag FROM numbered WHERE f_repeated
)
SELECT a.rule AS rule_a, b.rule AS rule_b, count(*) AS rows,
       count(*) FILTER (WHERE a.active_flag = 1) AS active_rows
FROM rule_rows a JOIN rule_rows b ON a.row_id = b.row_id AND a.rule <= b.rule
GROUP BY a.rule, b.rule
UNION ALL
SELECT a.rule, b.rule, 0, 0
FROM (SELECT DISTINCT rule FROM (VALUES ('K.BMX.PE.00005.O.002'), ('K.BMX.PE.00005.O.003'), ('K.BMX.PE.00005.O.004'), ('K.BMX.PE.00005.O.006'), ('K.BMX.PE.00005.O.007'), ('K.BMX.PE.00006.O.002'), ('K.BMX.PE.00006.O.003'), ('K.BMX.PE.00006.O.004')) t(rule)) a
JOIN (SELECT DISTINCT rule FROM (VALUES ('K.BMX.PE.00005.O.002'), ('K.BMX.PE.00005.O.003'), ('K.BMX.PE.00005.O.004'), ('K.BMX.PE.00005.O.006'), ('K.BMX.PE.00005.O.007'), ('K.BMX.PE.00006.O.002'), ('K.BMX.PE.00006.O.003'), ('K.BMX.PE.00006.O.004')) t(rule)) b ON a.rule <= b.rule
WHERE NOT EXISTS (
  SELECT 1 FROM rule_rows x JOIN rule_rows y ON x.row_id = y.row_id
  WHERE x.rule = a.rule AND y.rule = b.rule)
