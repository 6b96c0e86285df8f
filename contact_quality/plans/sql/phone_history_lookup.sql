SELECT person_id, changed_at, seq, prefix, line, phone_kind, loaded_at, contact_outcome
FROM phone_history WHERE person_id = '00000000'
