SELECT patient, code, unit, index_date, start_date AS measurement_date, number AS value_as_number
FROM readings JOIN members USING (patient)
WHERE start_date BETWEEN index_date - 365 AND index_date
QUALIFY row_number() OVER (PARTITION BY patient, code, unit ORDER BY start_date DESC, number DESC) = 1
