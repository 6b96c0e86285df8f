#, months AS (
  SELECT DISTINCT left(day, 7) AS month FROM versions
  WHERE regexp_full_match(left(day, 7), '[0-9]{4}-(0[1-9]|1[0-2])')
),
until AS (
  SELECT m.month, v.* FROM months m JOIN versions v ON v.day <= m.month || '-31'
),
last_day AS (SELECT month, person_id, max(day) AS day FROM until GROUP BY ALL),
last_seq AS (
  SELECT u.month, u.person_id, u.day, max(u.seq) AS seq
  FROM until u JOIN last_day l USING (month, person_id, day) GROUP BY ALL
),
phones AS (SELECT DISTINCT month, person_id, phone FROM until JOIN last_seq USING (month, person_id, day, seq)),
monthly AS (
  SELECT m.month, c.person_id, c.active_flag = 1 AS active, p.phone,
         c.email_local IS NULL OR c.email_domain IS NULL AS no_address
  FROM months m CROSS JOIN current_universe c
  LEFT JOIN phones p ON p.month = m.month AND p.person_id = c.person_id
),
counted AS (
  SELECT *, count(phone) OVER (PARTITION BY month, phone) AS carried FROM monthly
),
failing AS (
  SELECT month, person_id, coalesce(active, false) AS active, unnest([
    {'k': 'K.BMX.PE.00005.O.002', 'f': phone IS NULL},
    {'k': 'K.BMX.PE.00005.O.003', 'f': coalesce(length(phone) <> 10, false)},
    {'k': 'K.BMX.PE.00005.O.004', 'f': coalesce(regexp_matches(phone, '0{5}|1{5}|2{5}|3{5}|4{5}|5{5}|6{5}|7{5}|8{5}|9{5}'), false)},
    {'k': 'K.BMX.PE.00005.O.006', 'f': coalesce(regexp_matches(phone, '(0123456|1234567|2345678|3456789|4567890)[0-9]'), false)},
    {'k': 'K.BMX.PE.00005.O.007', 'f': carried >= 2},
    {'k': 'K.BMX.PE.00006.O.002', 'f': no_address}]) AS test
  FROM counted
)
SELECT month, test.k AS KPI_Name, count(*) FILTER (test.f) AS Numerador_Vig,
       count(DISTINCT person_id) AS Denominador_Vig,
       count(*) FILTER (test.f AND active) AS Numerador_Act, count(*) FILTER (active) AS Denominador_Act
FROM failing GROUP BY month, test.k
