-- uses: partner_records, date_columns
WITH records AS (
    SELECT 'partner' AS source, table_name, record FROM partner_records
    UNION ALL SELECT 'raw', 'patients', MAP {'birthdate': birthdate, 'deathdate': deathdate} FROM raw_patients
    UNION ALL SELECT 'raw', 'encounters', MAP {'start': start, 'stop': stop} FROM raw_encounters
    UNION ALL SELECT 'raw', source_table[5:], MAP {'start': start, 'stop': stop, 'date': start} FROM all_events
)
SELECT
    source, table_name, column_name,
    count(record) AS row_count,
    count(*) FILTER (record[column_name] <> '') AS filled_count,
    count(*) FILTER (record[column_name] <> ''
        AND TRY_CAST(regexp_extract(record[column_name], '^\d{4}-\d\d-\d\d') AS DATE) IS NULL)
        AS malformed_count
FROM (SELECT table_name, unnest(column_names) AS column_name FROM date_columns)
CROSS JOIN unnest(['raw', 'partner']) s (source)
LEFT JOIN records USING (source, table_name)
GROUP BY ALL
