WITH RECURSIVE links AS (
    SELECT DISTINCT concept_id_1 AS child, concept_id_2 AS parent
    FROM concept_relationship
    WHERE relationship_id = 'Is a' AND invalid_reason IS NULL
        AND concept_id_1 IN (SELECT concept_id FROM concept)
        AND concept_id_2 IN (SELECT concept_id FROM concept)
), levels (concept_id, level, newest, seen) AS (
    SELECT concept_id, 0, [concept_id], [concept_id] FROM concept
    UNION ALL
    SELECT concept_id, level + 1, list(DISTINCT parent), seen || list(DISTINCT parent)
    FROM (SELECT *, unnest(newest) AS child FROM levels) JOIN links USING (child)
    WHERE NOT list_contains(seen, parent)
    GROUP BY concept_id, level, seen
)
SELECT unnest(newest) AS ancestor_concept_id, concept_id AS descendant_concept_id, level AS min_levels
FROM levels
