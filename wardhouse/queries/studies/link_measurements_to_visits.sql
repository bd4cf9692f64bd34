SELECT
    patient, code, start_date AS measurement_date,
    (SELECT first(v.encounter ORDER BY v.start_date DESC, v.encounter) FROM visits v
        WHERE v.patient = m.patient AND m.start_date BETWEEN v.start_date AND v.end_date) AS linked_encounter
FROM measurements m WHERE visit_occurrence_id IS NULL
