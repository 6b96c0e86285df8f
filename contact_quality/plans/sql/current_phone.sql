SELECT person_id, phone FROM current_phone
