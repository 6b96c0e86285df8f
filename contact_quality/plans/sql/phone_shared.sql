SELECT u.person_id, u.person_type, u.full_name, u.email_local, u.email_domain, u.birth_date,
       u.created_at, u.customer_id, u.portfolio, u.active_flag, u.phone, c.phone_count
FROM universe u JOIN phone_counts c ON u.phone = c.phone WHERE c.phone_count >= 2
