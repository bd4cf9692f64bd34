SELECT *, count(*) AS row_count
FROM (
    SELECT source_table, 'unknown_patient' AS problem, patient AS reference
    FROM all_events ANTI JOIN persons USING (patient)
    UNION ALL
    SELECT 'raw_encounters', 'unknown_patient', patient FROM all_visits ANTI JOIN persons USING (patient)
    UNION ALL
    SELECT source_table, 'unknown_encounter', encounter FROM all_events ANTI JOIN all_visits USING (encounter)
    UNION ALL
    SELECT source_table, 'foreign_encounter', encounter
    FROM all_events e JOIN all_visits v USING (encounter) WHERE e.patient <> v.patient
)
WHERE reference IS NOT NULL
GROUP BY ALL
