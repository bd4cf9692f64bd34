SELECT
    person_id, gender_concept_id,
    year(birth_date) AS year_of_birth, month(birth_date) AS month_of_birth,
    day(birth_date) AS day_of_birth, birth_date::TIMESTAMP AS birth_datetime,
    race_concept_id, ethnicity_concept_id,
    patient AS person_source_value, gender_source_value, race_source_value, ethnicity_source_value
FROM persons
