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
)
SELECT 'K.BMX.PE.00005.O.002' AS KPI_Name, person_id, portfolio, active_flag, phone, email_local, email_domain FROM final_flags WHERE f_missing
UNION ALL SELECT 'K.BMX.PE.00005.O.003', person_id, portfolio, active_flag, phone, email_local, email_domain FROM final_flags WHERE f_bad_length
UNION ALL SELECT 'K.BMX.PE.00005.O.004', person_id, portfolio, active_flag, phone, email_local, email_domain FROM final_flags WHERE f_digit_run
UNION ALL SELECT 'K.BMX.PE.00005.O.006', person_id, portfolio, active_flag, phone, email_local, email_domain FROM final_flags WHERE f_sequence
UNION ALL SELECT 'K.BMX.PE.00005.O.007', person_id, portfolio, active_flag, phone, email_local, email_domain FROM final_flags WHERE f_shared
UNION ALL SELECT 'K.BMX.PE.00006.O.002', person_id, portfolio, active_flag, phone, email_local, email_domain FROM final_flags WHERE f_email_missing
UNION ALL SELECT 'K.BMX.PE.00006.O.003', person_id, portfolio, active_flag, phone, email_local, email_domain FROM final_flags WHERE f_bad_domain
UNION ALL SELECT 'K.BMX.PE.00006.O.004', person_id, portfolio, active_flag, phone, email_local, email_domain FROM final_flags WHERE f_repeated
