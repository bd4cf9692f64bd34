SELECT person_id, patient FROM members
