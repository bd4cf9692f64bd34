-- uses: build_cdm
-- In a fresh build only dates can break a rule: ids, concepts and date parts are computed.
WITH checked (table_name, date_column, filled, listed) AS (
    VALUES
        ('person', 'year_of_birth', ['gender_concept_id', 'person_source_value'],
            ['gender_concept_id', 'month_of_birth', 'day_of_birth']),
        ('visit_occurrence', 'visit_start_date', ['person_id', 'visit_concept_id'], ['visit_concept_id']),
        ('condition_occurrence', 'condition_start_date', ['person_id'], []),
        ('measurement', 'measurement_date', ['person_id'], []),
        ('drug_exposure', 'drug_exposure_start_date', ['person_id'], [])
), rules (table_name, column_name, rule, failed_rows) AS (
    SELECT table_name, date_column, 'not_null',
        (SELECT count(*) FROM model_rows m WHERE m.table_name = c.table_name AND day IS NULL)
    FROM checked c
    UNION ALL SELECT table_name, table_name || '_id', unnest(['not_null', 'unique']), 0 FROM checked
    UNION ALL SELECT table_name, unnest(filled), 'not_null', 0 FROM checked
    UNION ALL SELECT table_name, unnest(listed), 'accepted_values', 0 FROM checked
)
SELECT table_name, column_name, rule, row_count, failed_rows, failed_rows = 0 AS passed
FROM rules JOIN build_cdm USING (table_name)
