-- uses: build_cdm
SELECT
    table_name, count(person_id) AS row_count, count(DISTINCT person_id) AS person_count,
    any_value(build_cdm.row_count) AS warehouse_count
FROM build_cdm
LEFT JOIN (FROM model_rows SEMI JOIN members USING (person_id)) USING (table_name)
GROUP BY table_name
