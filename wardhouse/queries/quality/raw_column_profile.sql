WITH tables (table_name, is_row, cells) AS (
    -- The outer joins give an empty table one row, which names its columns and is not counted.
    SELECT 'raw_patients', is_row, to_json(t)
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM raw_patients) t ON true
    UNION ALL SELECT 'raw_encounters', is_row, to_json(t)
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM raw_encounters) t ON true
    UNION ALL SELECT 'raw_conditions', is_row, to_json(t)
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM raw_conditions) t ON true
    UNION ALL SELECT 'raw_medications', is_row, to_json(t)
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM raw_medications) t ON true
    UNION ALL SELECT 'raw_procedures', is_row, to_json(t)
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM raw_procedures) t ON true
    UNION ALL SELECT 'raw_observations', is_row, to_json(t)
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM raw_observations) t ON true
), cells AS (
    SELECT table_name, is_row, unnest(map_entries(cells::MAP(VARCHAR, VARCHAR)), recursive := true)
    FROM tables
)
SELECT
    table_name, key AS column_name,
    count(is_row) AS row_count,
    count(is_row) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count,
    count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INT AS max_length
FROM cells WHERE key <> 'is_row' GROUP BY ALL
