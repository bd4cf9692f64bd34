SELECT
    row_number() OVER (ORDER BY person_id, start_date, value, units, code, visit_occurrence_id)
        AS observation_id,
    person_id, 0 AS observation_concept_id, start_date AS observation_date,
    32817 AS observation_type_concept_id, value AS value_as_string,
    units AS unit_source_value, code AS observation_source_value, visit_occurrence_id
FROM domain_events WHERE domain = 'observation'
