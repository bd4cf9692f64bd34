-- The typed tables that all statements start from. Those named all_* include unknown patients.
WITH persons AS (
    SELECT
        row_number() OVER (ORDER BY id) AS person_id,
        id AS patient,
        TRY_CAST(regexp_extract(birthdate, '^\d{4}-\d\d-\d\d') AS DATE) AS birth_date,
        TRY_CAST(regexp_extract(deathdate, '^\d{4}-\d\d-\d\d') AS DATE) AS death_date,
        CASE lower(r.gender) WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' ELSE 'unknown' END AS gender,
        r.gender AS gender_source_value,
        race AS race_source_value,
        ethnicity AS ethnicity_source_value,
        -- Standard concept ids by lower-cased source value.
        coalesce(MAP {'m': 8507, 'f': 8532}[lower(r.gender)], 0) AS gender_concept_id,
        coalesce(MAP {'white': 8527, 'black': 8516, 'asian': 8515, 'native': 8657, 'hawaiian': 8557}
            [lower(race)], 0) AS race_concept_id,
        coalesce(MAP {'hispanic': 38003563, 'nonhispanic': 38003564}[lower(ethnicity)], 0)
            AS ethnicity_concept_id
    FROM raw_patients r
), all_visits AS (
    SELECT
        id AS encounter, patient, organization, encounterclass,
        TRY_CAST(regexp_extract(start, '^\d{4}-\d\d-\d\d') AS DATE) AS start_date,
        coalesce(TRY_CAST(regexp_extract(stop, '^\d{4}-\d\d-\d\d') AS DATE), start_date) AS end_date,
        coalesce(MAP {'inpatient': 9201, 'emergency': 9203, 'urgentcare': 9203}
            [lower(encounterclass)], 9202) AS visit_concept_id
    FROM raw_encounters
), visits AS (
    SELECT row_number() OVER (ORDER BY encounter) AS visit_occurrence_id, person_id, all_visits.*
    FROM all_visits JOIN persons USING (patient)
), periods AS (
    SELECT
        patient, person_id,
        min(start_date) AS period_start, max(end_date) AS period_end, count(*) AS visit_count
    FROM visits GROUP BY ALL
), all_events AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(start, '^\d{4}-\d\d-\d\d') AS DATE) AS start_date,
        TRY_CAST(regexp_extract(stop, '^\d{4}-\d\d-\d\d') AS DATE) AS stop_date,
        CASE WHEN regexp_full_match(value, '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity) *')
            THEN TRY_CAST(trim(value) AS DOUBLE) END AS number
    FROM (
        SELECT 'raw_conditions' AS source_table, 'condition_occurrence' AS domain, * FROM raw_conditions
        UNION ALL BY NAME
        SELECT 'raw_medications' AS source_table, 'drug_exposure' AS domain, * FROM raw_medications
        UNION ALL BY NAME
        SELECT 'raw_procedures' AS source_table, 'procedure_occurrence' AS domain, * FROM raw_procedures
        UNION ALL BY NAME
        SELECT
            'raw_observations' AS source_table,
            CASE WHEN lower(type) = 'numeric' THEN 'measurement'
                WHEN type IS NOT NULL THEN 'observation' END AS domain,
            date AS start,
            * EXCLUDE (date)
        FROM raw_observations
    )
), domain_events AS (
    SELECT e.*, p.person_id, v.visit_occurrence_id
    FROM all_events e
    JOIN persons p ON p.patient = e.patient
    LEFT JOIN visits v ON v.encounter = e.encounter
    WHERE domain IS NOT NULL
), conditions AS (
    FROM domain_events WHERE domain = 'condition_occurrence'
), drugs AS (
    FROM domain_events WHERE domain = 'drug_exposure'
), measurements AS (
    FROM domain_events WHERE domain = 'measurement'
), readings AS (
    SELECT *, coalesce(units, '') AS unit FROM measurements WHERE code IS NOT NULL AND isfinite(number)
), domains AS (
    SELECT unnest(['condition_occurrence', 'drug_exposure', 'procedure_occurrence', 'measurement',
        'observation']) AS domain
), condition_labels AS (
    SELECT code, description FROM raw_conditions GROUP BY ALL
), observation_labels AS (
    SELECT code, description FROM raw_observations GROUP BY ALL
), all_mappings AS (
    SELECT source_vocabulary_id AS vocabulary, source_code AS code, min(target_concept_id) AS target
    FROM source_to_concept_map WHERE invalid_reason IS NULL AND target_concept_id <> 0 GROUP BY ALL
), mappings AS (
    SELECT code, target FROM all_mappings WHERE vocabulary = 'ICD10_FR'
), members AS (
    SELECT patient, person_id, min(start_date) AS index_date
    FROM conditions
    WHERE code IN (SELECT code FROM condition_labels WHERE contains(lower(description), 'diabetes'))
    GROUP BY ALL
), model_rows AS (
    SELECT 'person' AS table_name, person_id, NULL AS visit_occurrence_id, birth_date AS day FROM persons
    UNION ALL SELECT 'death', person_id, NULL, death_date FROM persons WHERE death_date IS NOT NULL
    UNION ALL SELECT 'visit_occurrence', person_id, visit_occurrence_id, start_date FROM visits
    UNION ALL SELECT 'observation_period', person_id, NULL, period_start FROM periods
    UNION ALL SELECT domain, person_id, visit_occurrence_id, start_date FROM domain_events
), resources AS (
    SELECT 'Patient' AS resource_type, patient, person_id FROM persons
    UNION ALL SELECT 'Encounter', patient, person_id FROM visits
    UNION ALL SELECT 'Condition', patient, person_id FROM conditions
    UNION ALL SELECT 'Observation', patient, person_id FROM measurements WHERE isfinite(number)
), subjects AS (
    SELECT patient, {'reference': 'urn:uuid:' || regexp_replace(md5('Patient/' || patient),
        '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5')} AS subject
    FROM persons
)
