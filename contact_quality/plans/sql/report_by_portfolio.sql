#, portfolios AS (SELECT DISTINCT portfolio FROM universe),
shared AS (
  SELECT u.* FROM universe u JOIN phone_counts c ON u.phone = c.phone WHERE c.phone_count >= 2
),
rule_rows AS (
  SELECT 'K.BMX.PE.00005.O.002' AS KPI_Name, portfolio, active_flag FROM flags WHERE f_missing
  UNION ALL SELECT 'K.BMX.PE.00005.O.003', portfolio, active_flag FROM flags WHERE f_bad_length
  UNION ALL SELECT 'K.BMX.PE.00005.O.004', portfolio, active_flag FROM flags WHERE f_digit_run
  UNION ALL SELECT 'K.BMX.PE.00005.O.006', portfolio, active_flag FROM flags WHERE f_sequence
  UNION ALL SELECT 'K.BMX.PE.00005.O.007', portfolio, active_flag FROM shared
  UNION ALL SELECT 'K.BMX.PE.00006.O.002', portfolio, active_flag FROM flags WHERE f_email_missing
),
rules AS (
  SELECT * FROM (VALUES ('K.BMX.PE.00005.O.002'), ('K.BMX.PE.00005.O.003'), ('K.BMX.PE.00005.O.004'),
                        ('K.BMX.PE.00005.O.006'), ('K.BMX.PE.00005.O.007'), ('K.BMX.PE.00006.O.002')) AS r(KPI_Name)
),
dens AS (
  SELECT portfolio, count(DISTINCT person_id) AS den_vig, count(*) FILTER (WHERE active_flag = 1) AS den_act
  FROM universe GROUP BY portfolio
),
nums AS (
  SELECT KPI_Name, portfolio, count(*) AS num_vig, count(*) FILTER (WHERE active_flag = 1) AS num_act
  FROM rule_rows GROUP BY KPI_Name, portfolio
)
SELECT r.KPI_Name, coalesce(n.num_vig, 0) AS Numerador_Vig, d.den_vig AS Denominador_Vig,
       coalesce(n.num_act, 0) AS Numerador_Act, d.den_act AS Denominador_Act, p.portfolio
FROM rules r CROSS JOIN portfolios p
JOIN dens d ON d.portfolio = p.portfolio
LEFT JOIN nums n ON n.KPI_Name = r.KPI_Name AND n.portfolio = p.portfolio
