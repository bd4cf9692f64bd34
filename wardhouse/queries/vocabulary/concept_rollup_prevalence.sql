WITH RECURSIVE above (target, concept_id) AS (
    SELECT target, target FROM mappings
    UNION
    SELECT target, concept_id_2
    FROM above JOIN concept_relationship ON concept_id_1 = concept_id
    WHERE relationship_id = 'Is a' AND invalid_reason IS NULL
)
SELECT
    concept_id, count(*) AS record_count, count(DISTINCT patient) AS patient_count,
    count(*) FILTER (target = concept_id) AS direct_count
FROM conditions JOIN mappings USING (code) JOIN above USING (target)
GROUP BY concept_id
