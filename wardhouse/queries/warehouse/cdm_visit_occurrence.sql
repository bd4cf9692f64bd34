SELECT
    visit_occurrence_id, person_id, visit_concept_id,
    start_date AS visit_start_date, end_date AS visit_end_date,
    32817 AS visit_type_concept_id, encounterclass AS visit_source_value
FROM visits
