-- Common table expressions shared by the checks: the step-by-step build of
-- the member table, the current phones and the universe, in DuckDB SQL.
-- Ids convert only when the whole text is signed digits with an optional
-- fraction; the fraction is dropped.
corporate AS (
  SELECT CASE WHEN regexp_full_match(customer_id, '[+-]?[0-9]+([.][0-9]*)?')
              THEN TRY_CAST(regexp_extract(customer_id, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS customer_id,
         'BEI' AS portfolio,
         CASE WHEN regexp_full_match(active_flag, '[+-]?[0-9]+([.][0-9]*)?')
              THEN TRY_CAST(regexp_extract(active_flag, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS active_flag
  FROM corporate_feed
),
sme AS (
  SELECT CASE WHEN regexp_full_match(customer_id, '[+-]?[0-9]+([.][0-9]*)?')
              THEN TRY_CAST(regexp_extract(customer_id, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS customer_id,
         'PYMES' AS portfolio,
         CASE WHEN regexp_full_match(active_flag, '[+-]?[0-9]+([.][0-9]*)?')
              THEN TRY_CAST(regexp_extract(active_flag, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS active_flag
  FROM sme_feed
),
retail_tokens AS (
  SELECT list_transform(
           regexp_extract_all(record || '|', '("(?:[^"]|"")*"|[^|]*)[|]', 1),
           lambda f: CASE WHEN f = '' THEN NULL
                     WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"' THEN replace(f[2:-2], '""', '"')
                     ELSE f END) AS fields
  FROM retail_feed
),
retail_fields AS (
  SELECT fields[1] AS raw_id, fields[13] AS raw_flag FROM retail_tokens
),
retail AS (
  SELECT CASE WHEN regexp_full_match(raw_id, '[+-]?[0-9]+([.][0-9]*)?')
              THEN TRY_CAST(regexp_extract(raw_id, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS customer_id,
         'PARTICULARES' AS portfolio,
         CASE WHEN regexp_full_match(raw_flag, '[+-]?[0-9]+([.][0-9]*)?')
              THEN TRY_CAST(regexp_extract(raw_flag, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS active_flag
  FROM retail_fields
),
world AS (
  SELECT CASE WHEN regexp_full_match(buc_mx, '[+-]?[0-9]+([.][0-9]*)?')
              THEN TRY_CAST(regexp_extract(buc_mx, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS customer_id,
         'BMG' AS portfolio,
         1 AS active_flag
  FROM global_feed
),
members AS (
  SELECT * FROM corporate UNION ALL SELECT * FROM sme
  UNION ALL SELECT * FROM retail UNION ALL SELECT * FROM world
),
persons AS (
  SELECT *, CASE WHEN regexp_full_match(person_id, '[+-]?[0-9]+([.][0-9]*)?')
                 THEN TRY_CAST(regexp_extract(person_id, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS person_key
  FROM person_master
),
versions AS (
  SELECT person_id, substr(changed_at, 1, 10) AS day, seq,
         trim(prefix, ' ') || trim(line, ' ') AS phone
  FROM phone_history
),
latest_day AS (
  SELECT person_id, max(day) AS day FROM versions GROUP BY person_id
),
latest_seq AS (
  SELECT v.person_id, v.day, max(v.seq) AS seq
  FROM versions v JOIN latest_day l ON v.person_id = l.person_id AND v.day = l.day
  GROUP BY v.person_id, v.day
),
current_phone AS (
  SELECT DISTINCT v.person_id, v.phone
  FROM versions v JOIN latest_seq s
    ON v.person_id = s.person_id AND v.day = s.day AND v.seq = s.seq
),
current_universe AS (
  SELECT p.person_id, p.person_type, p.full_name, p.email_local, p.email_domain,
         p.birth_date, p.created_at, m.customer_id, m.portfolio, m.active_flag
  FROM persons p JOIN members m ON p.person_key = m.customer_id
),
universe AS (
  SELECT c.*, cp.phone
  FROM current_universe c LEFT JOIN current_phone cp ON c.person_id = cp.person_id
),
flags AS (
  SELECT *,
         phone IS NULL AS f_missing,
         phone IS NOT NULL AND length(phone) <> 10 AS f_bad_length,
         coalesce(regexp_matches(phone, '(0{5,}|1{5,}|2{5,}|3{5,}|4{5,}|5{5,}|6{5,}|7{5,}|8{5,}|9{5,})'), false) AS f_digit_run,
         coalesce(regexp_matches(phone, '(0123456|1234567|2345678|3456789|4567890)[0-9]'), false) AS f_sequence,
         email_local IS NULL OR email_domain IS NULL AS f_email_missing,
         coalesce(active_flag = 1, false) AS f_active
  FROM universe
),
phone_counts AS (
  SELECT phone, count(*) AS phone_count FROM universe WHERE phone IS NOT NULL GROUP BY phone
),
dictionary AS (
  SELECT replace(suffix, '.', '') AS dominio FROM email_domains
),
accepted AS (
  SELECT DISTINCT lower(trim(dominio, ' ')) AS label FROM dictionary WHERE dominio IS NOT NULL
),
labels AS (
  SELECT person_id, email_local, email_domain, active_flag,
         string_split(email_domain, '.')[1] AS label1,
         string_split(email_domain, '.')[2] AS label2,
         string_split(email_domain, '.')[3] AS label3,
         string_split(email_domain, '.')[4] AS label4
  FROM universe
),
bad_domain AS (
  SELECT l.* FROM labels l LEFT JOIN accepted a ON lower(trim(l.label2, ' ')) = a.label
  WHERE a.label IS NULL
)
