#, tests AS (
  SELECT 'K.BMX.PE.00005.O.003' AS KPI_Name, CAST(range AS INTEGER) AS threshold FROM range(7, 14)
  UNION ALL SELECT 'K.BMX.PE.00005.O.004', CAST(range AS INTEGER) FROM range(3, 11)
  UNION ALL SELECT 'K.BMX.PE.00005.O.007', unnest([2, 3, 5, 10, 100])
),
longest_run AS (
  SELECT u.phone, u.f_active, c.phone_count,
         coalesce(list_max(list_transform(
           regexp_extract_all(u.phone, '0+|1+|2+|3+|4+|5+|6+|7+|8+|9+'), lambda r: length(r))), 0) AS run
  FROM flags u JOIN phone_counts c ON u.phone = c.phone
),
flagged AS (
  SELECT t.KPI_Name, t.threshold, r.f_active,
         CASE right(t.KPI_Name, 3) WHEN '003' THEN length(r.phone) <> t.threshold
              WHEN '004' THEN r.run >= t.threshold ELSE r.phone_count >= t.threshold END AS hit
  FROM tests t LEFT JOIN longest_run r ON true
)
SELECT KPI_Name, threshold, count(*) FILTER (hit) AS Numerador_Vig,
       count(*) FILTER (hit AND f_active) AS Numerador_Act
FROM flagged GROUP BY KPI_Name, threshold
