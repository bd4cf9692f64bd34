SELECT
    patient, gender, birth_date::VARCHAR AS birth_date,
    concat(
        '{"resourceType":"Patient","identifier":',
        to_json([{'system': 'urn:wardhouse:source-patient', 'value': patient}]),
        ',"gender":' || to_json(gender), ',"birthDate":' || to_json(birth_date), '}') AS resource
FROM persons
