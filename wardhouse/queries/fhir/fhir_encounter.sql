SELECT
    encounter, patient,
    CASE visit_concept_id WHEN 9201 THEN 'IMP' WHEN 9203 THEN 'EMER' ELSE 'AMB' END AS class_code,
    start_date::VARCHAR AS period_start, end_date::VARCHAR AS period_end,
    concat(
        '{"resourceType":"Encounter","status":"finished","class":',
        to_json({'system': 'http://terminology.hl7.org/CodeSystem/v3-ActCode', 'code': class_code}),
        ',"period":{' || concat('"start":' || to_json(start_date) || ',') || '"end":' || to_json(end_date) || '}',
        ',"subject":' || to_json(subject), '}') AS resource
FROM visits JOIN subjects USING (patient)
