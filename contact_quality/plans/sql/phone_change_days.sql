SELECT DISTINCT person_id, day FROM versions
