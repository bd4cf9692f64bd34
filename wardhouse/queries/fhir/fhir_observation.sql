SELECT
    patient, code, start_date::VARCHAR AS effective_date, number AS quantity, nullif(units, '') AS unit,
    concat(
        '{"resourceType":"Observation","status":"final"',
        ',"code":{"coding":[{"system":"http://loinc.org"', ',"code":' || to_json(code), '}]}',
        ',"effectiveDateTime":' || to_json(start_date),
        ',"valueQuantity":{"value":' || to_json(number), ',"unit":' || to_json(unit), '}',
        ',"subject":' || to_json(subject), '}') AS resource
FROM measurements JOIN subjects USING (patient)
WHERE isfinite(number)
