SELECT
    m.*,
    CASE WHEN target_count = 0 THEN 'no_target'
        WHEN target_count > 1 THEN 'conflict'
        WHEN concept_id IS NULL THEN 'unknown_concept'
        WHEN invalid_reason IS NOT NULL THEN 'retired_concept'
        WHEN standard_concept IS DISTINCT FROM 'S' THEN 'not_standard'
        ELSE 'ok' END AS status
FROM (
    SELECT
        source_vocabulary_id, source_code, count(*) AS row_count,
        count(DISTINCT nullif(target_concept_id, 0)) AS target_count,
        min(nullif(target_concept_id, 0)) AS target_concept_id
    FROM source_to_concept_map
    WHERE invalid_reason IS NULL AND source_vocabulary_id IS NOT NULL AND source_code IS NOT NULL
    GROUP BY ALL
) m
LEFT JOIN concept ON concept_id = target_concept_id
