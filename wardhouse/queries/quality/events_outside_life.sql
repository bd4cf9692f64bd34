SELECT
    source_table, patient,
    count(*) FILTER (start_date < birth_date) AS before_birth,
    count(*) FILTER (start_date > death_date) AS after_death,
    count(*) FILTER ((start_date BETWEEN period_start AND period_end) IS NOT TRUE) AS outside_period
FROM all_events JOIN persons USING (patient) LEFT JOIN periods USING (patient)
WHERE start_date IS NOT NULL
GROUP BY source_table, patient
HAVING before_birth + after_death + outside_period > 0
