SELECT person_id, day, seq, phone FROM versions
