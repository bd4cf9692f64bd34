SELECT
    source_table,
    CASE WHEN patient IS NULL THEN 'null_patient'
        WHEN person_id IS NULL THEN 'unknown_patient'
        ELSE coalesce(domain, 'null_type') END AS outcome,
    count(*) AS row_count
FROM (
    SELECT source_table, patient, domain FROM all_events
    UNION ALL SELECT 'raw_encounters', patient, 'visit_occurrence' FROM all_visits
)
LEFT JOIN persons USING (patient)
GROUP BY ALL
