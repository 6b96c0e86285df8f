#, called AS (
  SELECT contact_outcome, trim(prefix, ' ') || trim(line, ' ') AS phone
  FROM (SELECT DISTINCT * FROM phone_history WHERE contact_outcome IS NOT NULL)
),
tested AS (
  SELECT 'K.BMX.PE.00005.O.002' AS KPI_Name, phone IS NULL AS flagged, contact_outcome FROM called
  UNION ALL
  SELECT 'K.BMX.PE.00005.O.003', coalesce(length(phone) <> 10, false), contact_outcome FROM called
  UNION ALL
  SELECT 'K.BMX.PE.00005.O.004',
         coalesce(regexp_matches(phone, '00000|11111|22222|33333|44444|55555|66666|77777|88888|99999'), false),
         contact_outcome FROM called
  UNION ALL
  SELECT 'K.BMX.PE.00005.O.006',
         coalesce(regexp_matches(phone, '(0123456|1234567|2345678|3456789|4567890)[0-9]'), false),
         contact_outcome FROM called
),
cases AS (
  SELECT 'K.BMX.PE.00005.O.' || unnest(['002', '003', '004', '006']) AS KPI_Name, flagged
  FROM (VALUES (true), (false)) AS f(flagged)
)
SELECT c.KPI_Name, c.flagged, count(t.contact_outcome) AS versions,
       count(*) FILTER (t.contact_outcome = 'reached') AS reached,
       count(*) FILTER (t.contact_outcome = 'wrong_number') AS wrong_number,
       count(*) FILTER (t.contact_outcome = 'no_answer') AS no_answer,
       count(*) FILTER (t.contact_outcome = 'reached') / nullif(count(t.contact_outcome), 0) AS reached_share
FROM cases c LEFT JOIN tested t ON c.KPI_Name = t.KPI_Name AND c.flagged = t.flagged
GROUP BY c.KPI_Name, c.flagged
