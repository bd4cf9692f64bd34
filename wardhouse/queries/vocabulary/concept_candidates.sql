WITH open_labels AS (
    SELECT DISTINCT code, description, lower(unnest(regexp_extract_all(description, '[\pL\p{Nd}]+'))) AS word
    FROM condition_labels ANTI JOIN mappings USING (code) WHERE code IS NOT NULL
), names AS (
    SELECT DISTINCT
        concept_id, concept_name, lower(unnest(regexp_extract_all(concept_name, '[\pL\p{Nd}]+'))) AS word
    FROM concept WHERE domain_id = 'Condition' AND standard_concept = 'S' AND invalid_reason IS NULL
), scored AS (
    SELECT code, description, concept_id, concept_name, count(*) / (l.size + n.size - count(*)) AS score
    FROM (SELECT *, count(*) OVER (PARTITION BY code, description) AS size FROM open_labels) l
    JOIN (SELECT *, count(*) OVER (PARTITION BY concept_id) AS size FROM names) n USING (word)
    GROUP BY code, description, concept_id, concept_name, l.size, n.size
)
SELECT
    code AS source_code, description,
    (row_number() OVER (PARTITION BY code, description ORDER BY score DESC, concept_id))::INT AS position,
    concept_id, concept_name, score
FROM scored WHERE score >= 0.4 QUALIFY position <= 5
