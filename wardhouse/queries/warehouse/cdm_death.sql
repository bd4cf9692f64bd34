SELECT person_id, day AS death_date, 32817 AS death_type_concept_id
FROM model_rows WHERE table_name = 'death'
