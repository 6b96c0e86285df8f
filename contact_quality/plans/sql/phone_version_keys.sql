SELECT person_id, day, seq FROM versions
