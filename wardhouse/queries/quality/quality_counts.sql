-- uses: cdm_column_contracts, coherence_violations, drug_interval_check, mapping_coverage
-- The quality report without the wording of its details.
WITH counted (position, check_name, table_name, n_violations) AS (
    SELECT
        list_position(['person', 'visit_occurrence', 'condition_occurrence', 'measurement',
            'drug_exposure'], table_name),
        'schema_' || table_name, table_name, count(*) FILTER (NOT passed)
    FROM cdm_column_contracts GROUP BY table_name
    UNION ALL
    SELECT *, (SELECT count(*) FROM coherence_violations WHERE check_name = name)
    FROM (
        VALUES (6, 'death_after_birth', 'death'), (7, 'visit_end_after_start', 'visit_occurrence'),
            (8, 'condition_end_after_start', 'condition_occurrence'),
            (10, 'measurement_positive_value', 'measurement')
    ) t (position, name, table_name)
)
SELECT position::INT AS position, check_name, table_name, n_violations = 0 AS passed, n_violations
FROM counted
UNION ALL SELECT 9, 'drug_end_after_start', 'drug_exposure', passed, output_count FROM drug_interval_check
UNION ALL
SELECT 11, 'mapping_coverage', 'omop', true, unmapped_before
FROM mapping_coverage WHERE table_name = 'overall'
