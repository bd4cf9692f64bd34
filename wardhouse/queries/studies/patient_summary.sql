WITH care AS (
    SELECT
        patient, count(encounter) AS visit_count,
        count(*) FILTER (visit_concept_id = 9201) AS inpatient_count, max(start_date) AS last_visit_date
    FROM persons LEFT JOIN visits USING (patient) GROUP BY patient
), coded AS (
    SELECT
        patient,
        count(DISTINCT code) FILTER (domain = 'condition_occurrence') AS condition_codes,
        count(DISTINCT code) FILTER (domain = 'drug_exposure') AS drug_codes,
        count(DISTINCT code) FILTER (domain = 'procedure_occurrence') AS procedure_codes,
        count(*) FILTER (domain = 'measurement') AS measurement_count
    FROM persons LEFT JOIN domain_events USING (patient) GROUP BY patient
), weighed AS (
    SELECT patient, first(number ORDER BY start_date DESC, number DESC) AS last_bmi
    FROM readings WHERE code = '39156-5' AND start_date IS NOT NULL GROUP BY patient
)
FROM (SELECT patient, (coalesce(year(death_date), 2024) - year(birth_date))::INT AS age FROM persons)
JOIN care USING (patient) JOIN coded USING (patient) LEFT JOIN weighed USING (patient)
