SELECT person_id, person_type, full_name, email_local, email_domain, birth_date, created_at, customer_id, portfolio, active_flag, phone,
       regexp_extract(phone, '(0123456|1234567|2345678|3456789|4567890)[0-9]', 1) AS matched_run
FROM flags WHERE f_sequence
