WITH typed AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(birthdate, '^\d{4}-\d\d-\d\d') AS DATE) AS born,
        TRY_CAST(regexp_extract(deathdate, '^\d{4}-\d\d-\d\d') AS DATE) AS died,
        CASE lower(gender) WHEN 'm' THEN 8507 WHEN 'f' THEN 8532 ELSE 0 END AS gender_id
    FROM raw_patient_updates
), winners AS (
    FROM typed
    WHERE id IS NOT NULL
        AND (born IS NOT NULL OR coalesce(birthdate, '') = '')
        AND (died IS NOT NULL OR coalesce(deathdate, '') = '')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, update_id DESC) = 1
)
SELECT
    row_number() OVER (ORDER BY p.person_id NULLS LAST, id) AS person_id,
    coalesce(patient, id) AS person_source_value,
    if(id IS NULL, p.birth_date, born) AS birth_date,
    if(id IS NULL, p.death_date, died) AS death_date,
    if(id IS NULL, p.gender_concept_id, gender_id) AS gender_concept_id,
    CASE WHEN id IS NULL THEN 'kept' WHEN patient IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM persons p FULL JOIN winners ON id = patient
