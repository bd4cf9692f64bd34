SELECT
    patient, start_date AS procedure_date, e.code AS procedure_source_value,
    coalesce(a.target, b.target, 0) AS procedure_concept_id,
    coalesce(a.vocabulary, b.vocabulary) AS mapped_by
FROM domain_events e
LEFT JOIN all_mappings a ON a.code = e.code AND a.vocabulary = 'CCAM'
LEFT JOIN all_mappings b ON b.code = e.code AND b.vocabulary = 'ICD10_FR'
WHERE domain = 'procedure_occurrence'
