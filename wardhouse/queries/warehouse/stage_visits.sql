SELECT
    visit_occurrence_id, encounter AS visit_source_id, person_id,
    start_date AS visit_start_date, end_date AS visit_end_date,
    encounterclass AS visit_source_value, visit_concept_id, 32817 AS visit_type_concept_id
FROM visits
