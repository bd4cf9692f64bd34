SELECT
    row_number() OVER (ORDER BY person_id, start_date, end_date, code, visit_occurrence_id)
        AS drug_exposure_id,
    person_id, 0 AS drug_concept_id,
    start_date AS drug_exposure_start_date, end_date AS drug_exposure_end_date,
    32817 AS drug_type_concept_id, code AS drug_source_value, visit_occurrence_id
FROM (SELECT *, coalesce(stop_date, start_date) AS end_date FROM drugs)
