SELECT
    table_name,
    count(person_id) AS row_count,
    count(DISTINCT person_id) AS person_count,
    count(visit_occurrence_id) AS linked_count,
    min(day) AS first_date,
    max(day) AS last_date
FROM (
    SELECT unnest(['person', 'death', 'visit_occurrence', 'observation_period']) AS table_name
    UNION ALL FROM domains
)
LEFT JOIN model_rows USING (table_name)
GROUP BY table_name
