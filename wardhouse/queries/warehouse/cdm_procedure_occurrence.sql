SELECT
    row_number() OVER (ORDER BY person_id, start_date, code, visit_occurrence_id)
        AS procedure_occurrence_id,
    person_id, 0 AS procedure_concept_id, start_date AS procedure_date,
    32817 AS procedure_type_concept_id, code AS procedure_source_value, visit_occurrence_id
FROM domain_events WHERE domain = 'procedure_occurrence'
