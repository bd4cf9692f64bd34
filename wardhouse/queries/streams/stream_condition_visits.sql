SELECT
    c.patient, encounter, code, c.start_date AS condition_start_date, v.start_date AS visit_start_date,
    visit_concept_id, (c.patient = v.patient) IS TRUE AS same_patient
FROM all_events c JOIN all_visits v USING (encounter)
WHERE source_table = 'raw_conditions'
