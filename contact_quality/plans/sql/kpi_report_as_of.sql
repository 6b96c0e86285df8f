#, versions_cut AS (
  SELECT * FROM versions WHERE day IS NOT NULL AND day <= '2023-12-31'
),
latest_day_cut AS (SELECT person_id, max(day) AS day FROM versions_cut GROUP BY person_id),
latest_seq_cut AS (
  SELECT v.person_id, v.day, max(v.seq) AS seq
  FROM versions_cut v JOIN latest_day_cut l ON v.person_id = l.person_id AND v.day = l.day
  GROUP BY v.person_id, v.day
),
current_phone_cut AS (
  SELECT DISTINCT v.person_id, v.phone
  FROM versions_cut v JOIN latest_seq_cut s ON v.person_id = s.person_id AND v.day = s.day AND v.seq = s.seq
),
universe_cut AS (
  SELECT c.*, cp.phone FROM current_universe c LEFT JOIN current_phone_cut cp ON c.person_id = cp.person_id
), denominators AS (
  SELECT (SELECT count(*) FROM (SELECT DISTINCT person_id FROM universe_cut)) AS den_vig,
         (SELECT count(*) FROM universe_cut WHERE active_flag = 1) AS den_act
),
numerators AS (
  SELECT 'K.BMX.PE.00005.O.002' AS KPI_Name,
         (SELECT count(*) FROM universe_cut WHERE phone IS NULL) AS num_vig,
         (SELECT count(*) FROM universe_cut WHERE phone IS NULL AND active_flag = 1) AS num_act
  UNION ALL
  SELECT 'K.BMX.PE.00005.O.003',
         (SELECT count(*) FROM universe_cut WHERE phone IS NOT NULL AND length(phone) <> 10),
         (SELECT count(*) FROM universe_cut WHERE phone IS NOT NULL AND length(phone) <> 10 AND active_flag = 1)
  UNION ALL
  SELECT 'K.BMX.PE.00005.O.004',
         (SELECT count(*) FROM universe_cut WHERE regexp_matches(phone, '(0{5,}|1{5,}|2{5,}|3{5,}|4{5,}|5{5,}|6{5,}|7{5,}|8{5,}|9{5,})')),
         (SELECT count(*) FROM universe_cut WHERE regexp_matches(phone, '(0{5,}|1{5,}|2{5,}|3{5,}|4{5,}|5{5,}|6{5,}|7{5,}|8{5,}|9{5,})') AND active_flag = 1)
  UNION ALL
  SELECT 'K.BMX.PE.00005.O.006',
         (SELECT count(*) FROM universe_cut WHERE regexp_matches(phone, '(0123456|1234567|2345678|3456789|4567890)[0-9]')),
         (SELECT count(*) FROM universe_cut WHERE regexp_matches(phone, '(0123456|1234567|2345678|3456789|4567890)[0-9]') AND active_flag = 1)
  UNION ALL
  SELECT 'K.BMX.PE.00005.O.007',
         (SELECT count(*) FROM universe_cut x JOIN (SELECT phone, count(*) AS n FROM universe_cut WHERE phone IS NOT NULL GROUP BY phone) c
            ON x.phone = c.phone WHERE c.n >= 2),
         (SELECT count(*) FROM universe_cut x JOIN (SELECT phone, count(*) AS n FROM universe_cut WHERE phone IS NOT NULL GROUP BY phone) c
            ON x.phone = c.phone WHERE c.n >= 2 AND x.active_flag = 1)
  UNION ALL
  SELECT 'K.BMX.PE.00006.O.002',
         (SELECT count(*) FROM universe_cut WHERE email_local IS NULL OR email_domain IS NULL),
         (SELECT count(*) FROM universe_cut WHERE (email_local IS NULL OR email_domain IS NULL) AND active_flag = 1)
)
SELECT n.KPI_Name, n.num_vig AS Numerador_Vig, d.den_vig AS Denominador_Vig,
       n.num_act AS Numerador_Act, d.den_act AS Denominador_Act
FROM numerators n, denominators d
