-- uses: csv_records
SELECT
    file_path,
    fields[list_position(names, 'date')] AS date,
    fields[list_position(names, 'patient')] AS patient,
    fields[list_position(names, 'encounter')] AS encounter,
    fields[list_position(names, 'code')] AS code,
    fields[list_position(names, 'description')] AS description,
    fields[list_position(names, 'base_cost')] AS base_cost
FROM csv_records
WHERE string_split(file_path, '/')[-1] = 'immunizations.csv' AND len(fields) = len(names)
