SELECT
    row_number() OVER (ORDER BY person_id, start_date, stop_date, code, visit_occurrence_id)
        AS condition_occurrence_id,
    person_id, 0 AS condition_concept_id,
    start_date AS condition_start_date, stop_date AS condition_end_date,
    32817 AS condition_type_concept_id, code AS condition_source_value,
    0 AS condition_source_concept_id, visit_occurrence_id
FROM conditions
