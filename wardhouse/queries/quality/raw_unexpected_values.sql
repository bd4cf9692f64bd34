WITH coded (table_name, column_name, source_value, accepted) AS (
    SELECT 'raw_patients', 'gender', gender, ['m', 'f'] FROM raw_patients
    UNION ALL
    SELECT 'raw_patients', 'race', race, ['white', 'black', 'asian', 'native', 'hawaiian'] FROM raw_patients
    UNION ALL
    SELECT 'raw_patients', 'ethnicity', ethnicity, ['hispanic', 'nonhispanic'] FROM raw_patients
    UNION ALL
    SELECT 'raw_encounters', 'encounterclass', encounterclass,
        ['inpatient', 'emergency', 'urgentcare', 'ambulatory', 'wellness', 'outpatient']
    FROM raw_encounters
    UNION ALL
    SELECT 'raw_observations', 'type', type, ['numeric', 'text'] FROM raw_observations
)
SELECT table_name, column_name, source_value, count(*) AS row_count
FROM coded WHERE NOT list_contains(accepted, lower(source_value)) GROUP BY ALL
