-- Every non-blank record of the export's files as a list of fields, beside its file's header.
WITH lines AS (
    SELECT
        file_path,
        list_filter(
            list_transform(
                regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:[^"\n]|"[^"]*")+'),
                lambda line: regexp_replace(line, '\r$', '')),
            lambda line: line <> '') AS lines
    FROM export_files
), split AS (
    SELECT
        file_path,
        list_transform(lines, lambda line: list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda field: nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), ''))) AS records
    FROM lines
)
SELECT
    file_path,
    list_transform(records[1], lambda name: lower(name)) AS names,
    unnest(records[2:]) AS fields
FROM split
