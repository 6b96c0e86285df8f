SELECT person_id, day AS latest_day FROM latest_day
