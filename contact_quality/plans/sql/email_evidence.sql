SELECT person_id, email_local, email_domain FROM universe
