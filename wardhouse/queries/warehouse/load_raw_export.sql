-- uses: csv_records
WITH files AS (
    SELECT file_path, regexp_extract(file_path, '(?:^|/)([^/]*)\.csv$', 1) AS name
    FROM export_files
    WHERE name IN ('patients', 'encounters', 'conditions', 'medications', 'observations',
        'procedures', 'immunizations', 'allergies', 'careplans', 'devices', 'imaging_studies',
        'supplies', 'organizations', 'providers', 'payers', 'payer_transitions', 'claims',
        'claims_transactions')
)
SELECT
    coalesce(name, 'total') AS table_name,
    count(DISTINCT file_path) AS file_count,
    count(*) FILTER (len(fields) = len(names)) AS row_count,
    count(*) FILTER (len(fields) <> len(names)) AS rejected_count,
    coalesce(sum(list_count(fields)) FILTER (len(fields) = len(names)), 0)::BIGINT AS value_count
FROM files LEFT JOIN csv_records USING (file_path)
GROUP BY ROLLUP (name)
