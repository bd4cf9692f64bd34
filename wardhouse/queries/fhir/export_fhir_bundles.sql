SELECT
    coalesce((person_id + 24) // 25, 1) AS bundle_no,
    min(patient) AS first_patient, max(patient) AS last_patient,
    count(*) FILTER (resource_type = 'Patient') AS patient_count,
    count(*) FILTER (resource_type = 'Encounter') AS encounter_count,
    count(*) FILTER (resource_type = 'Condition') AS condition_count,
    count(*) FILTER (resource_type = 'Observation') AS observation_count,
    count(resource_type) AS entry_count
FROM (SELECT 1) LEFT JOIN resources ON true
GROUP BY bundle_no
