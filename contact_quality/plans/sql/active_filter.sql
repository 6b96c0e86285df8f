SELECT person_id, person_type, full_name, email_local, email_domain, birth_date, created_at, customer_id, portfolio, active_flag, phone FROM universe WHERE active_flag = 1
