SELECT person_id, email_local, email_domain, active_flag, label1, label2, label3, label4 FROM bad_domain
