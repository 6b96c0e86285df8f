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
SELECT person_id, portfolio, active_flag, phone,
       f_missing AS phone_missing, f_bad_length AS phone_bad_length, f_digit_run AS phone_digit_run,
       f_sequence AS phone_sequence, f_shared AS phone_shared, f_email_missing AS email_missing,
       f_bad_domain AS email_bad_domain
FROM final_flags
