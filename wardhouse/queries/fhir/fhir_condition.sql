SELECT
    patient, 'active' AS clinical_status, code, start_date::VARCHAR AS onset_date,
    concat(
        '{"resourceType":"Condition","clinicalStatus":{"coding":',
        to_json([{'system': 'http://terminology.hl7.org/CodeSystem/condition-clinical', 'code': 'active'}]),
        '},"code":{"coding":[{"system":"http://snomed.info/sct"', ',"code":' || to_json(code), '}]}',
        ',"onsetDateTime":' || to_json(start_date), ',"subject":' || to_json(subject), '}') AS resource
FROM conditions JOIN subjects USING (patient)
