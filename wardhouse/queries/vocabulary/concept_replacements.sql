WITH RECURSIVE successors AS (
    SELECT concept_id_1 AS reached, min(concept_id_2) AS successor
    FROM concept_relationship
    WHERE relationship_id = 'Concept replaced by' AND invalid_reason IS NULL
    GROUP BY ALL
), retired AS (
    SELECT concept_id FROM concept WHERE invalid_reason IS NOT NULL
), walks (concept_id, reached, trail) AS (
    SELECT concept_id, concept_id, [concept_id] FROM retired
    UNION ALL
    SELECT concept_id, successor, trail || [successor]
    FROM walks JOIN successors USING (reached)
    WHERE reached IN (FROM retired) AND NOT list_contains(trail, successor)
)
SELECT
    concept_id, reached AS current_concept_id, (len(trail) - 1)::INT AS hops,
    (SELECT count(*) FROM source_to_concept_map
        WHERE invalid_reason IS NULL AND target_concept_id = concept_id) AS map_rows
FROM retired
LEFT JOIN (
    FROM walks WHERE reached IN (SELECT concept_id FROM concept WHERE invalid_reason IS NULL)
) USING (concept_id)
