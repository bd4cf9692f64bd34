SELECT
    'death_after_birth' AS check_name, patient, NULL AS item,
    birth_date AS start_date, death_date AS end_date, NULL AS value_as_number
FROM persons WHERE death_date < birth_date
UNION ALL
SELECT 'visit_end_after_start', patient, encounter, start_date, end_date, NULL
FROM visits WHERE end_date < start_date
UNION ALL
SELECT 'condition_end_after_start', patient, code, start_date, stop_date, NULL
FROM conditions WHERE stop_date < start_date
UNION ALL
SELECT 'measurement_positive_value', patient, code, start_date, NULL, number
FROM measurements WHERE code IN ('8302-2', '29463-7', '39156-5', '8310-5', '8867-4') AND number <= 0
