SELECT
    row_number() OVER (ORDER BY person_id, start_date, number, units, code, visit_occurrence_id)
        AS measurement_id,
    person_id, 0 AS measurement_concept_id, start_date AS measurement_date,
    32817 AS measurement_type_concept_id, number AS value_as_number,
    units AS unit_source_value, code AS measurement_source_value, visit_occurrence_id
FROM measurements
