SELECT person_id, day, seq FROM latest_seq
