-- The partner's records that have as many fields as their header, each as a map by column name.
WITH lines AS (
    SELECT
        regexp_extract(file_path, '(?:^|/)([^/]*)\.csv$', 1) AS table_name,
        list_filter(
            list_transform(
                regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:[^"\n]|"[^"]*")+'),
                lambda line: regexp_replace(line, '\r$', '')),
            lambda line: line <> '') AS lines
    FROM partner_export_files
), split AS (
    SELECT
        table_name,
        list_transform(lines, lambda line: list_transform(
            regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;]*)', 1),
            lambda field: nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), ''))) AS records
    FROM lines
), listed AS (
    SELECT
        table_name,
        list_transform(records[1], lambda name: lower(name)) AS names,
        unnest(records[2:]) AS fields
    FROM split
)
SELECT table_name, map_from_entries(list_zip(names, fields, true)) AS record
FROM listed WHERE len(fields) = len(names)
