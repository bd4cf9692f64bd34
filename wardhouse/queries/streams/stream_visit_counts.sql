SELECT
    date_trunc('week', start_date)::DATE AS week_start, coalesce(organization, '') AS organization,
    count(*) AS visit_count,
    count(*) FILTER (visit_concept_id = 9201) AS inpatient_count,
    count(*) FILTER (visit_concept_id = 9203) AS emergency_count,
    count(*) FILTER (visit_concept_id = 9202) AS outpatient_count
FROM visits WHERE start_date IS NOT NULL GROUP BY 1, 2
