SELECT person_id, person_type, full_name, email_local, email_domain, birth_date, created_at, customer_id, portfolio, active_flag, phone,
       regexp_extract(phone, '(0{5,}|1{5,}|2{5,}|3{5,}|4{5,}|5{5,}|6{5,}|7{5,}|8{5,}|9{5,})', 1) AS matched_run
FROM flags WHERE f_digit_run AND f_active
