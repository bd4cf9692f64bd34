WITH checked AS (
    SELECT 'Patient' AS resource_type, patient, birth_date AS event_date FROM persons
    UNION ALL BY NAME
    SELECT 'Encounter' AS resource_type, patient, start_date AS event_date, end_date FROM visits
    UNION ALL BY NAME
    SELECT 'Condition' AS resource_type, patient, start_date AS event_date, code, true AS is_coded
    FROM conditions
    UNION ALL BY NAME
    SELECT 'Observation' AS resource_type, patient, start_date AS event_date, code, true AS is_coded, number
    FROM measurements WHERE number IS NOT NULL
)
SELECT
    resource_type, patient, code, event_date,
    list_filter([
        if(event_date IS NULL, 'missing_date', NULL),
        if(end_date < event_date, 'reversed_period', NULL),
        if(is_coded AND coalesce(code, '') = '', 'missing_code', NULL),
        if(regexp_matches(code, '^[[:space:]]|[[:space:]]$'), 'bad_code', NULL),
        if(NOT isfinite(number), 'not_finite', NULL)
    ], lambda error: error IS NOT NULL) AS errors
FROM checked WHERE len(errors) > 0
