SELECT DISTINCT * FROM raw_medications
