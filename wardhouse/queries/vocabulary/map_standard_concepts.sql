WITH used AS (
    SELECT
        domain, code, count(*) AS row_count, count(DISTINCT patient) AS patient_count,
        CASE WHEN domain LIKE '%occurrence' THEN 'SNOMED'
            WHEN domain = 'drug_exposure' THEN 'RxNorm' ELSE 'LOINC' END AS vocabulary_id
    FROM domain_events WHERE code IS NOT NULL GROUP BY domain, code
), targets AS (
    SELECT DISTINCT s.vocabulary_id, s.concept_code AS code, t.concept_id
    FROM concept_relationship r
    JOIN concept s ON s.concept_id = concept_id_1
    JOIN concept t ON t.concept_id = concept_id_2
    WHERE relationship_id = 'Maps to' AND r.invalid_reason IS NULL
        AND t.standard_concept = 'S' AND t.invalid_reason IS NULL
)
SELECT domain, code AS source_code, coalesce(concept_id, 0) AS concept_id, row_count, patient_count
FROM used LEFT JOIN targets USING (vocabulary_id, code)
