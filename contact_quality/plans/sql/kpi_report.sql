#, denominators AS (
  SELECT (SELECT count(*) FROM (SELECT DISTINCT person_id FROM universe)) AS den_vig,
         (SELECT count(*) FROM universe WHERE active_flag = 1) AS den_act
),
numerators AS (
  SELECT 'K.BMX.PE.00005.O.002' AS KPI_Name,
         (SELECT count(*) FROM universe WHERE phone IS NULL) AS num_vig,
         (SELECT count(*) FROM universe WHERE phone IS NULL AND active_flag = 1) AS num_act
  UNION ALL
  SELECT 'K.BMX.PE.00005.O.003',
         (SELECT count(*) FROM universe WHERE phone IS NOT NULL AND length(phone) <> 10),
         (SELECT count(*) FROM universe WHERE phone IS NOT NULL AND length(phone) <> 10 AND active_flag = 1)
  UNION ALL
  SELECT 'K.BMX.PE.00005.O.004',
         (SELECT count(*) FROM universe WHERE regexp_matches(phone, '(0{5,}|1{5,}|2{5,}|3{5,}|4{5,}|5{5,}|6{5,}|7{5,}|8{5,}|9{5,})')),
         (SELECT count(*) FROM universe WHERE regexp_matches(phone, '(0{5,}|1{5,}|2{5,}|3{5,}|4{5,}|5{5,}|6{5,}|7{5,}|8{5,}|9{5,})') AND active_flag = 1)
  UNION ALL
  SELECT 'K.BMX.PE.00005.O.006',
         (SELECT count(*) FROM universe WHERE regexp_matches(phone, '(0123456|1234567|2345678|3456789|4567890)[0-9]')),
         (SELECT count(*) FROM universe WHERE regexp_matches(phone, '(0123456|1234567|2345678|3456789|4567890)[0-9]') AND active_flag = 1)
  UNION ALL
  SELECT 'K.BMX.PE.00005.O.007',
         (SELECT count(*) FROM universe x JOIN (SELECT phone, count(*) AS n FROM universe WHERE phone IS NOT NULL GROUP BY phone) c
            ON x.phone = c.phone WHERE c.n >= 2),
         (SELECT count(*) FROM universe x JOIN (SELECT phone, count(*) AS n FROM universe WHERE phone IS NOT NULL GROUP BY phone) c
            ON x.phone = c.phone WHERE c.n >= 2 AND x.active_flag = 1)
  UNION ALL
  SELECT 'K.BMX.PE.00006.O.002',
         (SELECT count(*) FROM universe WHERE email_local IS NULL OR email_domain IS NULL),
         (SELECT count(*) FROM universe WHERE (email_local IS NULL OR email_domain IS NULL) AND active_flag = 1)
)
SELECT n.KPI_Name, n.num_vig AS Numerador_Vig, d.den_vig AS Denominador_Vig,
       n.num_act AS Numerador_Act, d.den_act AS Denominador_Act
FROM numerators n, denominators d
