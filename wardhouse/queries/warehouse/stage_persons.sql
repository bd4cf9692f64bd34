SELECT
    person_id, patient AS person_source_value, birth_date, death_date,
    gender_source_value, gender_concept_id, race_source_value, race_concept_id,
    ethnicity_source_value, ethnicity_concept_id
FROM persons
