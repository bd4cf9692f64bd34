SELECT
    patient, code, start AS measured_at, number AS value_as_number, unit,
    count(*) OVER (PARTITION BY patient, code) AS reading_count
FROM readings
WHERE code IN ('8302-2', '29463-7', '39156-5', '8310-5', '8867-4') AND start_date IS NOT NULL AND number > 0
QUALIFY row_number() OVER (PARTITION BY patient, code ORDER BY start DESC, number DESC, unit DESC) = 1
